"""Convert reply trees into formatted conversations with a loss mask."""

from gapwright.llm.chat.reply_trees import best_branches, turns_as_replies
from gapwright.llm.chat.template import ChatTemplate

__all__ = ["ChatTemplate", "best_branches", "turns_as_replies"]
