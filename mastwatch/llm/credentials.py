"""Detect and redact secrets by linking the parts of a credential, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and the endpoint they give access to. A *strong* match
is reported on its own. A *weak* match, such as a user name or a random-looking string, is reported only if an
interval join finds a complementary part nearby in the same scope, a block of text delimited by blank lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from mastwatch.functions.values import floor_div, map_values
from mastwatch.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    sanitized_text,
    join_results,
)
from mastwatch.llm.spans import bind_once, merge_spans, slice_outside_spans
from mastwatch.sources.storage import stage

# Maximum distance between two parts of a credential, in code points.
MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A Java regex with a single capture group, which holds the sensitive value and ends the match.

    A match is strong if its value has at least ``strong_from`` characters, and always weak if that is None.
    A weak match is reported as ``weak_kind``, if set.
    """

    kind: str
    role: str | None
    pattern: str
    strong_from: int | None = None
    weak_kind: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"
_BASE64_CHAR = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = (
    f"(?={_BASE64_CHAR}*[0-9])(?={_BASE64_CHAR}*[a-z])(?={_BASE64_CHAR}*[A-Z])"
)
_SERVICE_URL_PATTERN = r"(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ldaps?|s3)://|https?://(?:api|s3)\."

# Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        6,
        "short",
    ),
    Detector("access", "identifier", r"(AKIA[A-Z0-9]{16,})", 20),
    Detector("hex", "secret", r"([0-9a-f]{24,})", 24),
    Detector(
        "key",
        "secret",
        rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{32}}){_MIXED_CHARS_LOOKAHEAD}({_BASE64_CHAR}+={{0,2}})",
    ),
    Detector(
        "pin",
        "secret",
        rf"(?i)(?<![a-z])(?:pwd|pass|pin){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|client_?id){_ASSIGNMENT_PATTERN}([\w@.+-]+)",
    ),
    Detector(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.:/-]+)",
    ),
    Detector("url", "endpoint", rf"(?<![a-z])(?:{_SERVICE_URL_PATTERN})([\w.:@/%-]+)"),
)
_SCOPE_DELIMITER = Detector("blank", None, r"(\n[\x20\t\r]*\n)")


def scan_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add or replace ``secrets``, an array of the findings (start, end, kind, role, strong) in the full ``text``.

    Offsets are in code points and end-exclusive. Matches of the same kind are leftmost and non-overlapping; different
    kinds may overlap. Null or empty text has no findings. Duplicate rows each get their findings, null doc_ids
    are supported, and other columns pass through.
    """
    finding = struct("start", "order", "end", "kind", "role", "strong")
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("order")
    )
    findings_by_doc = _coalesce_and_materialize(
        _detect_secrets(docs, reach)
        .groupBy(*DOC_KEY)
        .agg(sorted_findings.alias("secrets"))
    )
    return join_results(
        docs,
        findings_by_doc,
        lambda result: {"secrets": coalesce(result["secrets"], array())},
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", reach: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Replace the value of each finding in ``text`` with a placeholder. Overlapping values share one placeholder.

    Text without findings, including null, is left unchanged. No rows are added or dropped.
    """
    value_spans = _detect_secrets(docs, reach).select(
        *DOC_KEY, col("value_start").alias("start"), col("value_end").alias("end")
    )

    def redact_text(result: Column) -> dict[str, Column]:
        masked = array_join(
            slice_outside_spans(sanitized_text(), result["spans"]), placeholder
        )
        return {"text": when(result.isNull(), col("text")).otherwise(masked)}

    return join_results(
        docs, _coalesce_and_materialize(merge_spans(value_spans)), redact_text
    )


def _coalesce_and_materialize(rows: DataFrame) -> DataFrame:
    """Materialize narrow shuffle output as one file per core instead of one per shuffle partition.

    Each file requires writer buffers and, on a mounted disk, several child processes. Materializing also gives Spark
    size statistics, so it can broadcast a small set of findings instead of shuffling the documents.
    """
    return stage(rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism))


def _detect_secrets(docs: DataFrame, reach: int) -> DataFrame:
    """Return all strong candidates, plus weak ones that have a complementary part within ``reach`` code points.

    The interval join is implemented as an equi-join on buckets of about ``reach`` code points, so each candidate
    is compared only with its few neighbours, even in a dump of a million keys.
    """
    candidates = _coalesce_and_materialize(_find_candidates(select_keyed_texts(docs)))
    start, end = col("start"), col("end")

    def explode_buckets(*positions: Column) -> Column:
        return explode(
            array_distinct(
                array(*(floor_div(position, reach + 1) for position in positions))
            )
        ).alias("stretch")

    weak_candidates = candidates.filter("NOT strong").select(
        "*", explode_buckets(start - reach, start, end, end + reach)
    )
    parts = candidates.select(
        *DOC_KEY,
        "scope",
        struct("role", "start", "end").alias("part"),
        explode_buckets(start, end),
    )
    is_complementary = (col("role") == "secret") != (col("part.role") == "secret")
    is_nearby = greatest(col("part.start") - end, start - col("part.end")).between(
        0, reach
    )
    linked = weak_candidates.join(parts, [*DOC_KEY, "scope", "stretch"]).filter(
        is_complementary & is_nearby
    )
    return candidates.filter("strong").union(
        linked.select(*candidates.columns).distinct()
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return every match with its scope, its span in code points, and the span of its value in bytes.

    Spark's regex extraction does not return positions, so offsets are running sums of match and gap lengths.
    """
    extracted = texts.withColumns(
        {detector.kind: _extract_matches(detector) for detector in DETECTORS}
    )
    matches = concat(
        *(
            _measure_matches(col(detector.kind), detector, order)
            for order, detector in enumerate(DETECTORS)
        )
    )
    scope_delimiters = _measure_matches(
        _extract_matches(_SCOPE_DELIMITER), _SCOPE_DELIMITER, len(DETECTORS)
    )
    matches_and_delimiters = bind_once(
        matches, lambda arr: when(size(arr) > 0, concat(arr, scope_delimiters))
    )
    exploded = (
        extracted.select(*DOC_KEY, posexplode(matches_and_delimiters))
        .select(*DOC_KEY, "pos", "col.*")
        .distinct()
    )

    running_window = Window.partitionBy(*DOC_KEY, "order").orderBy("pos")
    end, value_end = (
        F.sum(step).over(running_window).cast("int") for step in ("step", "step_bytes")
    )
    kind = coalesce(
        when(~col("strong"), _lookup_detector_field("weak_kind")),
        _lookup_detector_field("kind"),
    )
    with_offsets = exploded.repartition(*DOC_KEY).select(
        *DOC_KEY,
        "order",
        "strong",
        kind.alias("kind"),
        _lookup_detector_field("role").alias("role"),
        (end - col("length")).alias("start"),
        end.alias("end"),
        (value_end - col("value_bytes")).alias("value_start"),
        value_end.alias("value_end"),
    )
    scope = count_if(col("kind").isNull()).over(
        Window.partitionBy(*DOC_KEY).orderBy("start")
    )
    return with_offsets.withColumn("scope", scope).filter("kind IS NOT NULL")


def _lookup_detector_field(field: str) -> Column:
    return map_values(
        "order",
        {order: getattr(detector, field) for order, detector in enumerate(DETECTORS)},
    )


def _extract_matches(detector: Detector) -> Column:
    return regexp_extract_all("text", lit(detector.pattern), 0)


def _measure_matches(matches: Column, detector: Detector, order: int) -> Column:
    """Return each match's length and ``step``, the distance from the end of the previous match to its own end."""

    def measure_match(match: Column, gap: Column) -> Column:
        value_bytes = octet_length(regexp_extract(match, detector.pattern, 1))
        return struct(
            lit(order).alias("order"),
            (
                lit(False)
                if detector.strong_from is None
                else value_bytes >= detector.strong_from
            ).alias("strong"),
            length(match).alias("length"),
            value_bytes.alias("value_bytes"),
            (length(gap) + length(match)).alias("step"),
            (octet_length(gap) + octet_length(match)).alias("step_bytes"),
        )

    gaps = F.slice(split("text", detector.pattern), 1, size(matches))
    return when(size(matches) > 0, zip_with(matches, gaps, measure_match)).otherwise(
        array()
    )
