"""Word lists and alphabets for name detection and surrogate generation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gapwright.errors import UnsuitableDataError

NameLists = Mapping[tuple[str, str], Sequence[str]]

# Given names are embedded in the query plan, so tables with more than this many are rejected.
MAX_GIVEN_NAMES = 20_000
NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+"

# Common given names by script and gender. A name is only ever replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lisa Maria Marie Mary Monika Olivia Patricia Priya Sarah Sophie
        Susan""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier
        John José Joseph Juan Klaus Luis Matthew Michael Paul Peter Pierre Richard Robert Stefan Thomas William
        Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a name. They are not replaced, so the gender they indicate is preserved.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Street address suffixes. They are not replaced.
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street Terrace".split()

# Surname suffixes that indicate gender and are therefore preserved in the surrogate.
GENDERED_ENDINGS = (
    "dóttir eva ova ová ska ski ев ева ин ина ов ова ская ский ας ης ος ου".split()
)

# Replacement alphabet for each character class. Vowels replace vowels so that generated words are pronounceable.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周明华文林山田",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHangul}": "김이박최정강조윤민서준지현수영",
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def with_more_names(names_df: DataFrame) -> NameLists:
    """Merge the built-in given names with those in a DataFrame of ``name``, ``script`` and ``gender``.

    Names listed under multiple genders are grouped into separate lists. Rows that contain a null, or whose name isn't
    a single capitalised word, are dropped.
    """
    valid_df = (
        names_df.select("name", "script", "gender")
        .dropna()
        .where(col("name").rlike(rf"\A{NAME_WORD}\z"))
    )
    rows = valid_df.distinct().take(MAX_GIVEN_NAMES + 1)
    if len(rows) > MAX_GIVEN_NAMES:
        raise UnsuitableDataError(f"There are more than {MAX_GIVEN_NAMES} given names.")
    builtin_rows = [
        (name, script, gender)
        for (script, gender), names in GIVEN_NAMES.items()
        for name in names
    ]
    scripts = {}
    genders = defaultdict(set)
    name_lists = defaultdict(list)
    for name, script, gender in builtin_rows + sorted(rows):
        scripts.setdefault(name, script)
        genders[name].add(gender)
    for name in sorted(scripts):
        name_lists[scripts[name], " or ".join(sorted(genders[name]))].append(name)
    return dict(name_lists)
