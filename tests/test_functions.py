import random
from decimal import Decimal


from linetally.functions import fields, strict_int, word_tokens


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_word_tokens_split_on_five_ascii_whitespace(spark):
    text = "a\tb\fc\nd\re f\u000bg h i  \t j"
    assert _one(spark, word_tokens("s"), [text])[0] == ["a", "b", "c", "d", "e", "f\u000bg", "h i", "j"]


def test_word_tokens_keep_case_and_punctuation(spark):
    assert _one(spark, word_tokens("s"), ["The the, the"])[0] == ["The", "the,", "the"]
    assert _one(spark, word_tokens("s"), ["", "   ", None]) == [[], [], None]


def test_fields_split_on_spaces_only(spark):
    got = _one(spark, fields("s"), [" h  a\tb c  ", "", "   ", "x"])
    assert got == [["", "h", "a\tb", "c"], [], [], ["x"]]


def test_strict_int_accepts_sign_and_leading_zeros(spark):
    values = ["+5", "-7", "007", "2147483647", "-2147483648", "2147483648", "1.5", "12\t", "-", " 5", "١٢", "", "1e3", "0x10"]
    got = _one(spark, strict_int("s"), values)
    assert got == [5, -7, 7, 2147483647, -2147483648, None, None, None, None, None, None, None, None, None]


def java_text(d: float) -> str:
    """Java's layout of the shortest round-trip decimal of ``d``, from Python's repr."""
    if d != d:
        return "NaN"
    if d in (float("inf"), float("-inf")):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if str(d).startswith("-") else "0.0"
    t = Decimal(repr(d)).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = t.exponent + len(t.digits) - 1
    sign = "-" if t.sign else ""
    if 1e-3 <= abs(d) < 1e7:
        if exp >= 0:
            return sign + digits[: exp + 1].ljust(exp + 1, "0") + "." + (digits[exp + 1:] or "0")
        return sign + "0." + "0" * (-exp - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)
