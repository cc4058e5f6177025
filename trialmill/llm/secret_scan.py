"""Find credentials in texts, including those that only show as several parts. Built from SQL functions alone.

A credential has up to three parts: an access identifier, a secret and an endpoint. Strong patterns are reported
wherever they match. Weak ones would flood the report with user names, hosts and random strings, so they are reported
only where an interval join finds a complementary part nearby in the same scope. A scope is a paragraph or a section
of a configuration file.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trialmill.llm.corpus import (
    join_on_doc_key,
    document_key,
    document_text,
    materialize,
)
from trialmill.runtime import unique_name

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"
MAX_PAIR_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group``, which must end where the match ends, is a part if it has ``min_length`` characters.

    Matches are leftmost and do not overlap. A text is searched only if it contains one of the ``cues``, if any.
    A ``strong`` rule reports its whole match, and a weak one only the part.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    strong: bool = False
    cues: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_TOKEN = "[A-Za-z0-9+/_-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_LOGIN = r"[^\s/:@]{1,128}"
_PASSWORD = r"[^\s/@]{1,128}"

# What credentials and their parts look like. Spans that start together are listed in this order.
RULES = (
    Rule(
        "assign",
        SECRET,
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
        True,
        _ASSIGNMENT_OPERATORS,
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True, cues=("AKIA",)),
    Rule("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:(?:client|key)_?id|user(?:name)?|login){_ASSIGNMENT}([\w.@-]+)",
        1,
        3,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Rule("url_login", IDENTIFIER, f"://({_LOGIN})(?=:{_PASSWORD}@)", 1, cues=("://",)),
    Rule("url_password", SECRET, f"://{_LOGIN}:({_PASSWORD})(?=@)", 1, cues=("://",)),
    Rule(
        "passphrase",
        SECRET,
        rf"""(?i)(?:pwd|pass(?:word|wd|phrase)?){_ASSIGNMENT}([^\s"',;\[]+)""",
        1,
        4,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "opaque",
        SECRET,
        f"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?={_TOKEN}*[0-9])(?={_TOKEN}*[a-z])(?={_TOKEN}*[A-Z]){_TOKEN}+={{0,2}}",
    ),
    Rule(
        "url_host", ENDPOINT, rf"://(?:[^\s/@]{{1,257}}@)?({_HOST})", 1, cues=("://",)
    ),
    Rule(
        "host",
        ENDPOINT,
        f"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z]{{2,16}}://)({_HOST})",
        1,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "address",
        ENDPOINT,
        r"[0-9](?<![\w.][0-9])[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?(?!\w|\.[0-9])",
    ),
    Rule("scope", BOUNDARY, r"\n(?=[\x20\t\r]*\n|\[[\w\x20.-]{1,80}\]\r?\n)"),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.strong)


def _get_rule_field(field: str) -> Column:
    return get(lit([getattr(rule, field) for rule in RULES]), "rule")


def _matches(rule: Rule) -> Column:
    """For each match, how far its end is from the end of the one before, and how long its part and its span are."""
    text, pattern = col("text"), lit(rule.pattern)
    pieces = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("part"),
    )
    measured = transform(
        pieces,
        lambda piece: struct(
            (F.length(piece["gap"]) + F.length(piece["whole"])).alias("step"),
            (octet_length(piece["gap"]) + octet_length(piece["whole"])).alias(
                "byte_step"
            ),
            F.length(piece["part"]).alias("length"),
            octet_length(piece["part"]).alias("bytes"),
            F.length(piece["whole" if rule.strong else "part"]).alias("span_length"),
        ),
    )
    cued = reduce(or_, map(text.contains, rule.cues)) if rule.cues else lit(True)
    return when(cued & text.rlike(rule.pattern), measured)


def find_credential_parts(docs: DataFrame) -> DataFrame:
    """Every candidate: ``doc_key``, ``scope``, the number of its ``rule``, and its place in characters and bytes.

    Its reported span begins at ``span_start`` and ends with the part.
    """
    matches = (
        docs.select(document_key(), document_text())
        .select(
            "doc_key", posexplode(array(*map(_matches, RULES))).alias("rule", "matches")
        )
        .select("doc_key", "rule", posexplode("matches").alias("number", "match"))
        .select("doc_key", "rule", "number", "match.*")
        .filter(col("step").isNotNull())
        .distinct()
    )
    earlier = Window.partitionBy("doc_key", "rule").orderBy("number")
    end = F.sum("step").over(earlier)
    byte_end = F.sum("byte_step").over(earlier)
    boundary = _get_rule_field("role") == BOUNDARY
    return (
        matches.repartition("doc_key")
        .withColumns({"end": end, "byte_end": byte_end})
        .withColumns(
            {
                "start": col("end") - col("length"),
                "byte_start": col("byte_end") - col("bytes"),
            }
        )
        .withColumn(
            "scope",
            count_if(boundary).over(Window.partitionBy("doc_key").orderBy("start")),
        )
        .filter(~boundary & (col("length") >= _get_rule_field("min_length")))
        .withColumn("span_start", col("end") - col("span_length"))
        .select(
            "doc_key",
            "scope",
            "start",
            "rule",
            "end",
            "byte_start",
            "byte_end",
            "span_start",
        )
    )


def _find_paired_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complementary part at most ``reach`` characters away in their scope.

    A secret complements an identifier or an endpoint, and the other way round. The join key includes a stretch of
    ``reach`` characters, so a part meets only its surroundings, even in a text that consists of credentials.
    """

    def stretches(*places: Column) -> Column:
        return explode(
            array_distinct(array(*[floor(place / (reach + 1)) for place in places]))
        )

    start = col("start")
    end = col("end")
    secret = _get_rule_field("role") == SECRET
    weak = parts.filter(~_get_rule_field("strong")).select(
        "*", stretches(start, end).alias("stretch"), secret.alias("secret")
    )
    partners = parts.select(
        "doc_key",
        "scope",
        stretches(start - reach, start, end, end + reach).alias("stretch"),
        (~secret).alias("secret"),
        start.alias("partner_start"),
        end.alias("partner_end"),
    )
    gap = greatest(col("partner_start") - end, start - col("partner_end"))
    near = weak.join(partners, ["doc_key", "scope", "stretch", "secret"]).filter(
        gap.between(0, reach)
    )
    return near.select(parts.columns)


def _find_reportable_parts(docs: DataFrame, reach: int) -> DataFrame:
    """The strong parts, and the weak ones once per partner."""
    parts = materialize(find_credential_parts(docs))
    return parts.filter(_get_rule_field("strong")).union(
        _find_paired_parts(parts, reach)
    )


def find_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """``doc_id`` and ``spans`` for each row: ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are ordered by start, then as in ``RULES``; those of different kinds may overlap. A null, empty or clean
    text has an empty list. Rows with a null or repeated id get the spans of their own text. The span of an
    assignment runs from its keyword to the end of its value.
    """
    start = col("span_start").alias("start")
    ranked = struct(
        start,
        "rule",
        struct(_get_rule_field("kind").alias("kind"), start, "end").alias("span"),
    )
    found = (
        _find_reportable_parts(docs, reach)
        .groupBy("doc_key")
        .agg(sort_array(collect_set(ranked))["span"].alias("spans"))
    )
    rows = docs.select(document_key()).join(materialize(found), "doc_key", "left")
    return rows.select("doc_key.doc_id", coalesce("spans", array()).alias("spans"))


def _gaps_by_document(spans: DataFrame, name: str) -> DataFrame:
    """The byte ranges before each run of touching spans, and where the text goes on after the last."""
    before = (
        Window.partitionBy("doc_key")
        .orderBy("byte_start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = spans.withColumn("covered", F.max("byte_end").over(before))
    opens = col("covered").isNull() | (col("byte_start") > col("covered"))
    gap = when(
        opens,
        struct(
            coalesce("covered", lit(0)).alias("start"), col("byte_start").alias("end")
        ),
    )
    kept = struct(
        sort_array(collect_list(gap)).alias("gaps"), F.max("byte_end").alias("rest")
    )
    return materialize(rows.groupBy("doc_key").agg(kept.alias(name)))


def redact_secrets(
    docs: DataFrame, reach: int = MAX_PAIR_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """All rows and columns, with each run of touching spans of ``find_secrets`` replaced by ``placeholder``.

    Of an assignment only the value is replaced.
    ``n_chars``, if there is such a column, follows the new text. Rows without a span are unchanged, nulls included.
    """
    name = unique_name("kept")
    kept = col(name)

    def redact(raw: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return raw.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
                "string"
            )

        pieces = transform(kept["gaps"], lambda gap: between(gap["start"], gap["end"]))
        return array_join(
            array_append(pieces, between(kept["rest"], F.length(raw))), placeholder
        )

    # Bytes can be cut without counting characters, and as a lambda's argument they are made once, not once per gap.
    redacted = transform(array(document_text().cast("binary")), redact)[0]
    rows = join_on_doc_key(
        docs, _gaps_by_document(_find_reportable_parts(docs, reach), name)
    )
    rows = rows.withColumn("text", when(kept.isNull(), col("text")).otherwise(redacted))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn(
            "n_chars", when(kept.isNull(), col("n_chars")).otherwise(length)
        )
    return rows.drop(name)
