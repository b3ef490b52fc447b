"""The flat-vote CSV export: write it, and read it back safely.

The export has a header and one row per vote, with ``reasonsList`` written as
a list literal (``['Mucho calor', 'Aire cargado']``). Reading decodes that
literal with a pattern, never by evaluating the text: only a bracketed list
or parenthesised tuple of quoted strings (single or double quotes, optional
trailing comma) is accepted, ``[]`` is an empty list and an empty cell is
NULL. Anything else is malformed; such rows are quarantined with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.functions.values import time_from_text
from roomsense.schemas import VOTE_EXPORT, VOTE_EXPORT_COLUMNS

# A single- or double-quoted string; a backslash takes the next character as it is.
_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""


def list_pattern(allow_none: bool = False) -> str:
    """A full-match pattern of a list or tuple literal of quoted strings (``None`` items optional)."""
    elem = f"(?:{_QUOTED}|None)" if allow_none else f"(?:{_QUOTED})"
    items = rf"(?:{elem}(?:\s*,\s*{elem})*\s*,?)?"
    return rf"(?s)^\s*(?:\[\s*{items}\s*\]|\(\s*{items}\s*\))\s*\z"


LIST_LITERAL = list_pattern()

EXPORT_COLUMNS = VOTE_EXPORT_COLUMNS + ["survey_id"]
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def encode_list(values: Column) -> Column:
    """A list literal of the strings, with backslashes and quotes escaped; NULL stays NULL."""
    escaped = lambda x: F.regexp_replace(x, r"([\\'])", r"\\$1")
    quoted = F.transform(values, lambda x: F.coalesce(F.concat(F.lit("'"), escaped(x), F.lit("'")), F.lit("None")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def decode_list(text: Column, allow_none: bool = False) -> Column:
    """The strings of a well-formed list literal; NULL for an empty cell or malformed text.

    ``allow_none`` also accepts ``None`` items (NULL elements), which
    ``write_votes_csv`` writes for NULL reasons.
    """
    token = f"{_QUOTED}|None" if allow_none else _QUOTED
    tokens = F.regexp_extract_all(text, F.lit(f"(?s){token}"), F.lit(0))
    plain = lambda t: F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), r"(?s)\\(.)", "$1")
    values = F.transform(tokens, lambda t: F.when(t == "None", F.lit(None).cast("string")).otherwise(plain(t)))
    return F.when(text.rlike(list_pattern(allow_none)), values)


def list_problem(text: Column, allow_none: bool = False) -> Column:
    """Why a ``reasonsList`` cell is malformed, or NULL when it is fine (empty cells are fine)."""
    return F.when(text.isNull() | (text == ""), F.lit(None)).when(
        ~text.rlike(list_pattern(allow_none)), F.lit("reasonsList is not a list of quoted strings")
    )


def write_votes_csv(flat_votes: DataFrame, path: str) -> None:
    """Write flat votes as one CSV file with a header, in export column order plus ``survey_id``.

    Text is quoted, so a missing value (an empty cell) and an empty text differ; times carry six
    fractional digits. Cells are put together where the votes are flattened; a single task then
    writes the lines.
    """

    def cell(name: str) -> Column:
        value, kind = F.col(name), flat_votes.schema[name].dataType
        if name == "reasonsList":
            value, kind = encode_list(value), T.StringType()
        elif name == "date":
            value, kind = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"), T.StringType()
        if isinstance(kind, T.StringType):
            value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(value.cast("string"), F.lit(""))

    lines = flat_votes.select(F.concat_ws(",", *map(cell, EXPORT_COLUMNS)).alias("line")).repartition(1)
    header = flat_votes.sparkSession.createDataFrame([(",".join(EXPORT_COLUMNS),)], "line string").coalesce(1)
    header.unionAll(lines).coalesce(1).write.text(path)


def read_votes_csv(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Read an export written by ``write_votes_csv`` back into typed flat votes.

    ``kind`` is the ``type`` of all its votes, if they share one. Then many tasks read the file at once:
    inside a text every quote is doubled, so a new line with ``"kind",`` always begins a vote. Without
    it one task reads the whole file, as texts may hold line breaks.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    # A NULL is an empty cell and an empty text is "".
    # Reading with a control character as the null marker keeps the two
    # apart: the parser reports an unquoted empty cell as that marker.
    options = {**CSV_OPTIONS, "nullValue": "\u0001"}
    if not kind:
        return typed_votes(spark.read.options(**options).schema(schema).csv(path), empty_is_null=False, allow_none=True)
    begin = '"' + kind.replace('"', '""') + '",'
    votes = spark.read.option("lineSep", f"\n{begin}").text(path).select(F.regexp_replace("value", r"\n\z", "").alias("rest"))
    cells = F.from_csv(F.concat(F.lit(begin), "rest"), schema.simpleString()[7:-1].replace(":", " "), {**options, "header": "false"})
    raw = votes.where(F.col("rest") != ",".join(EXPORT_COLUMNS)).select(cells.alias("cells")).select("cells.*")
    return typed_votes(raw, empty_is_null=False, allow_none=True)


def typed_votes(raw: DataFrame, empty_is_null: bool = True, allow_none: bool = False) -> DataFrame:
    """Text export columns as typed flat-vote columns (see ``FLAT_VOTES``), plus ``problem``.

    ``date`` drops any zone offset, ``reasonsList`` is decoded as a list
    literal, and ``problem`` says why a row is malformed. With
    ``empty_is_null`` an empty cell is NULL; without it (CSV written by
    ``write_votes_csv``, where the reader already tells a quoted empty text
    from a missing value) empty text is kept, except that an empty list
    cell is still NULL.
    """

    def cell(c: str) -> Column:
        if c not in raw.columns:
            return F.lit(None).cast("string")
        return F.when(F.col(c) != "", F.col(c)) if empty_is_null or c == "reasonsList" else F.col(c)

    return raw.select(
        cell("type").alias("type"),
        cell("id").try_cast("int").alias("id"),
        cell("survey_id").alias("survey_id"),
        cell("subjectId").alias("subjectId"),
        time_from_text(cell("date")).alias("date"),
        cell("duration").try_cast("int").alias("duration"),
        cell("room").alias("room"),
        cell("reasonsString").alias("reasonsString"),
        cell("category").alias("category"),
        cell("score").try_cast("int").alias("score"),
        decode_list(cell("reasonsList"), allow_none).alias("reasonsList"),
        cell("timestamp").try_cast("double").alias("timestamp"),
        cell("measure").alias("measure"),
        list_problem(F.col("reasonsList"), allow_none).alias("problem"),
    )


def read_vote_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored vote export (every cell text) as typed flat votes plus ``problem``."""
    return typed_votes(spark.read.schema(VOTE_EXPORT).format(fmt).load(path))

