"""Convert text to a template, replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each template token is either one of these placeholders or the hash of a word.
NUMBER, UNIT, NAME = range(3)

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF"
_WORD = "|".join(
    (
        rf"[a-zA-Z\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++",
        r"[0-9]++(?:[.,][0-9]++)*+",
        rf"[{_CJK_RANGES}\p{{N}}]",
        r"\p{Sc}(?=[0-9])|(?<=[0-9])[%°\p{Sc}]",
    )
)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money: symbols, then words that take a plural s.
_UNIT_SYMBOLS = (
    "mm cm km ft mg kg lb lbs oz ml mph kph foot feet inch inches $ € £ ¥ % °".split()
)
_UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint gallon
    second minute hour day week month year cent dollar euro rupee percent degree
""".split()
# English words that are capitalised at the start of a sentence but are not names.
_SENTENCE_OPENERS = """
    after all an and answer as at before both but by calculate compute did do does during each every
    explain find for from given he her his how if in is it let of on she so solve suppose that the
    their then there these they this to today we what when where which while who why with write you
""".split()


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` and ``template`` columns. Punctuation is dropped."""
    words = F.regexp_extract_all("text", F.lit(_WORD), 0)
    tokenised = texts.withColumn("words", words).drop("text")
    return tokenised.withColumn(
        "template", F.zip_with("words", fold_case("words"), _canonical_token)
    )


def fold_case(words: Column | str) -> Column:
    """Case-fold an array of words. Uses upper case so that ß and ss also compare equal."""
    return F.transform(words, lambda word: F.upper(word))


def is_placeholder(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.between(NUMBER, NAME)


def _canonical_token(word: Column, upper: Column) -> Column:
    def matches_any(*candidates: str) -> Column:
        return upper.isin([candidate.upper() for candidate in candidates])

    is_capitalised = word.rlike(r"^\p{Lu}\p{Ll}")
    return (
        F.when(((word >= "0") & (word < ":")) | matches_any(*_NUMBER_WORDS), NUMBER)
        .when(
            matches_any(
                *_UNIT_SYMBOLS, *_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS)
            ),
            UNIT,
        )
        .when(is_capitalised & ~matches_any(*_SENTENCE_OPENERS), NAME)
        .otherwise(F.xxhash64(upper))
    )
