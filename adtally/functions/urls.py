"""Query-string parameters of URLs, decoded with Spark built-ins.

Tracking and referrer URLs may be relative, use ``;`` as well as ``&`` between
parameters, repeat names, carry bare names without ``=``, and contain raw or
broken escapes. A strict URI parser rejects many of them, so the query text
is cut out with a regular expression and split with array functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text after the first '?' up to the fragment.
_QUERY = r"^[^?#]*\?([^#]*)"


# A '%' that does not start a two-hex-digit escape.
_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def form_decode(text: Column | str) -> Column:
    """Form-decode text (``+`` is a space, ``%XX`` a UTF-8 byte); NULL on a bad escape.

    The explicit check rejects escapes such as ``%+0`` that the JVM decoder
    would read as a signed hex number.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(~text.rlike(_BAD_ESCAPE), F.try_url_decode(text))


def query_text(url: Column | str) -> Column:
    """The query part of a URL, NULL when it has no ``?``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.when(url.rlike(r"^[^?#]*\?"), F.regexp_extract(url, _QUERY, 1))


def query_params(url: Column | str) -> Column:
    """``array<struct<name, value>>`` of a URL's decoded parameters.

    Pieces are split on ``&`` and ``;``; empty pieces are skipped. A piece splits
    at its first ``=``; without one the value is NULL. Names and values are
    form-decoded (``+`` is a space). A value with a bad escape is NULL, a piece
    whose name has a bad escape is dropped, and a repeated name keeps its last
    occurrence. Entries come out ordered by name.

    The last occurrence is found by sorting the entries on (name, position) and
    keeping the final entry of each run of equal names: O(k log k) in the number
    of parameters, so very long URLs stay cheap.
    """
    pieces = F.filter(F.split(query_text(url), "[&;]"), lambda p: p != "")
    decoded = F.transform(
        pieces,
        lambda p, i: F.struct(
            form_decode(F.substring_index(p, "=", 1)).alias("name"),
            i.alias("pos"),
            F.when(
                F.instr(p, "=") > 0,
                form_decode(F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1)),
            ).alias("value"),
        ),
    )
    ordered = F.array_sort(F.filter(decoded, lambda e: e["name"].isNotNull()))
    # Pair each entry with the next entry's name; lambdas below refer only to
    # their own element, so no array is rebuilt per element.
    following = F.slice(F.transform(ordered, lambda e: e["name"]), 2, F.size(ordered))
    pairs = F.arrays_zip(ordered.alias("entry"), following.alias("next_name"))
    last = F.filter(pairs, lambda z: z["next_name"].isNull()
                    | (z["next_name"] != z["entry"]["name"]))
    return F.transform(last, lambda z: F.struct(z["entry"]["name"].alias("name"),
                                                z["entry"]["value"].alias("value")))
