"""Factor-vector text parsing and vector arithmetic as built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One plain number: optional sign, digits with an optional fraction or a leading-dot
# fraction, optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"

# A bracketed list or parenthesised tuple of numbers with an optional trailing comma.
# A one-element tuple needs its comma, as in Python. Blanks may surround the numbers.
LIST_TEXT = rf"^\s*\[\s*(?:{NUMBER}\s*(?:,\s*{NUMBER}\s*)*,?\s*)?\]\s*$"
TUPLE_TEXT = rf"^\s*\(\s*(?:{NUMBER}\s*,\s*(?:{NUMBER}\s*(?:,\s*{NUMBER}\s*)*,?\s*)?)?\)\s*$"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def clean_vector_text(text: Column) -> Column:
    """Strip white space, then outer double quotes, then outer single quotes."""
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    s = F.regexp_replace(s, r'^"+|"+$', "")
    return F.regexp_replace(s, r"^'+|'+$", "")


def vector_text_is_valid(cleaned: Column) -> Column:
    """The rule of LIST_TEXT and TUPLE_TEXT, checked number by number.

    One pattern over a whole line recurses in Java for each number, so long lines would
    overflow the stack and broken ones would be tried in many ways.
    """
    def check(s: Column) -> Column:
        is_list = s.startswith("[") & s.endswith("]")
        is_tuple = s.startswith("(") & s.endswith(")")
        inner = F.regexp_replace(F.substring(s, F.lit(2), F.greatest(F.length(s) - 2, F.lit(0))), r"\s+$", "")

        def holds_numbers(inner: Column) -> Column:
            pieces = F.split(F.regexp_replace(inner, r",$", ""), ",", -1)
            numbers = F.forall(pieces, lambda p: p.rlike(rf"^\s*{NUMBER}\s*$"))
            return (inner == "") | (numbers & (is_list | inner.contains(",")))

        return (is_list | is_tuple) & (F.length(s) >= 2) & once(inner, holds_numbers)

    return F.coalesce(once(F.regexp_replace(cleaned, r"^\s+|\s+$", ""), check), F.lit(False))


def parse_vector_text(cleaned: Column) -> Column:
    """Numbers of a valid list text as 32-bit floats, in order.

    Each number is read as a double and then narrowed, the same two steps a Python
    float list converted to float32 takes.
    """
    numbers = F.regexp_extract_all(cleaned, F.lit(NUMBER), 0)
    return F.transform(numbers, lambda n: n.cast("double").cast("float"))


def dot(a: Column, b: Column) -> Column:
    """Dot product over the common leading length, in double, summed in index order.

    `zip_with` pads the shorter array with nulls; those products count as 0, so an
    empty vector gives 0.
    """
    products = F.zip_with(a, b, lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def mean_vector(features: Column, dims: int) -> Column:
    """Element-wise mean of equal-length vectors in double (an aggregate expression).

    Written as one `avg` per position so it is a single partial/final hash aggregate.
    """
    return F.array(*[F.avg(features[i].cast("double")) for i in range(dims)])


def unit_hash(*parts: Column) -> Column:
    """A portable hash in [0, 1): the first 32 bits of md5 over ':'-joined parts.

    The same expression is available in SQL engines that have md5, so sample and split
    decisions can be reproduced outside Spark.
    """
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
