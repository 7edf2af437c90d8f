"""DuckDB SQL fragments for parsing raw text, used to build the jobs' plain-SQL definitions."""

from gapwright.functions.missing import MISSING_TOKENS


def missing_token_to_null(text: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END"


def number(text: str, data_type: str = "double") -> str:
    """Return SQL that parses a decimal number, giving null if invalid. Integer types accept only whole numbers."""
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    is_numeric = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    fits_type = (
        f"isfinite({value})" if data_type == "double" else f"{value} = floor({value})"
    )
    return f"CASE WHEN {is_numeric} AND {fits_type} THEN try_cast({value} AS {data_type}) END"


def nan_to_null(table: str, double_columns: tuple[str, ...]) -> str:
    """Return a subquery that replaces NaN with null in the given columns."""
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}::DOUBLE) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"
