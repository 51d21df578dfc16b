"""Detect personal data by pattern bootstrapping (Agichtein and Gravano, Snowball, 2000).

Well-formed emails, IP addresses, card and phone numbers are the seed entities. The words around an
identifier are its lexical patterns, such as ``reach me _``. Patterns and identifiers form a
bipartite graph that Spark scores iteratively: a pattern's confidence comes from its known
identifiers of one kind, and an identifier's from the trusted patterns that match it. Identifiers
discovered in one pass induce further patterns in the next.

Passes do not rescan the texts. The graph stays in a DataFrame throughout, and its edges are
deduplicated, so duplicate documents add no evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.llm.batches import map_batches, chunk_text_batches
from shortfall.llm.columns import (
    DOCUMENT_KEY_TYPE,
    document_key,
    unique_column_name,
    extract_words,
)
from shortfall.llm.identifiers import find_mentions
from shortfall.operators.joins import skew_join
from shortfall.storage import write_out

# Credentials have no recognisable format, so their seeds are the values assigned to these names.
CREDENTIAL_NAMES = ("password", "passwd", "passcode", "token", "secret", "api_key")

# Distinctive values have at least six characters, including a digit or an at sign. Other values,
# such as "12" or "sunshine", are ambiguous without their context.
_DISTINCTIVE_PATTERN = r"(?s)^(?=.{6}).*?[0-9@]"
_TOKEN_PATTERN = r"[\p{L}\p{N}_]+|\S"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how far bootstrapping generalises from the seeds.

    A pattern's confidence is the summed confidence of its identifiers of one kind, divided by its
    total identifier count plus the smoothing term ``doubt``. With the defaults, accepting a new
    identifier takes at least five seeds. Each pass multiplies the confidence of newly discovered
    identifiers by ``decay``.
    """

    passes: int = 3
    min_confidence: float = 0.7
    doubt: float = 1.0
    decay: float = 0.95
    credential_names: tuple[str, ...] = CREDENTIAL_NAMES


def with_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add or replace ``spans``: the ``start``, ``end``, ``kind`` and ``by_format`` of each match.

    Offsets are in code points, end-exclusive and sorted ascending. Well-formed values are always
    detected, as is any value assigned to a credential name. ``seeds`` may supply additional known
    entities as ``kind`` and ``value``, which match wherever they do not split a word. Matches may
    overlap. Ties between kinds resolve to the alphabetically last kind.

    Learned patterns match identifiers of any length, but only those with a digit or an at sign, so
    "ring us on Monday" is not flagged. Unless they are in ``seeds``, values without either and
    values under six characters are flagged only where their own context identifies them, so
    "passcode: 12" does not flag other occurrences of 12.

    Texts are searched in full; null and empty texts have no spans. IDs may be null or duplicated,
    duplicate rows get the same spans, and other columns pass through unchanged.
    """
    return _with_spans(docs, "spans", seeds, config)


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each ``with_personal_data`` match in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Texts without matches and all
    other columns are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    masked_text = F.arrow_udf(_mask_spans, "string")("text", spans_col)
    return (
        _with_spans(docs, spans_col, seeds, config)
        .withColumn("text", masked_text)
        .drop(spans_col)
    )


def discover_identifiers(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Propagate confidence from ``seeds`` over ``edges``, distinct ``pattern``, ``value`` pairs.

    Returns the ``value``, ``kind`` and ``confidence`` of the seeds and all discovered identifiers.
    """
    confidence = F.col("confidence")
    known_identifiers = write_out(
        seeds.where(F.col("kind").isNotNull())
        .groupBy("value")
        .agg(F.max("kind").alias("kind"), F.lit(1.0).alias("confidence"))
    )
    # Prune patterns that cannot reach the threshold even if all their other identifiers are known.
    smoothed_count = F.col("count") + config.doubt
    candidate_patterns = edges.groupBy("pattern").count()
    candidate_patterns = candidate_patterns.where(
        _meets_confidence_threshold((F.col("count") - 1) / smoothed_count, config)
    )
    graph = write_out(skew_join(edges, candidate_patterns, ["pattern"]))
    for _ in range(config.passes):
        scored_edges = skew_join(graph, known_identifiers, ["value"], "left")
        trusted_patterns = (
            scored_edges.groupBy("pattern", "count", "kind")
            .agg((F.sum(confidence) / smoothed_count).alias("confidence"))
            .where(_meets_confidence_threshold(confidence, config))
        )
        unmatched_edges = scored_edges.where(F.col("kind").isNull()).select(
            "pattern", "value"
        )
        new_identifiers = write_out(
            skew_join(unmatched_edges, trusted_patterns, ["pattern"])
            .groupBy("value", "kind")
            .agg(
                F.round(config.decay * (1 - F.product(1 - confidence)), 6).alias(
                    "confidence"
                )
            )
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("value", "best.*")
        )
        if new_identifiers.isEmpty():
            break
        known_identifiers = known_identifiers.unionByName(new_identifiers)
    return known_identifiers


def _meets_confidence_threshold(confidence: Column, config: BootstrapConfig) -> Column:
    """Check the inclusive threshold, rounding first so summation order cannot decide a tie."""
    return F.round(confidence, 9) >= config.min_confidence


def _with_spans(
    docs: DataFrame, output_col: str, seeds: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    mentions = write_out(_extract_mentions(docs, seeds, tuple(config.credential_names)))
    by_format = F.col("by_format")
    is_distinctive = F.col("distinctive")
    credential_patterns = [
        f"{name} {separator} _"
        for name in config.credential_names
        for separator in "=:"
    ]
    is_credential = F.col("assigned") | F.exists(
        "patterns", lambda p: p.isin(credential_patterns)
    )
    credential_kind = F.when(is_credential, F.lit("credential"))
    kind = F.coalesce("kind", credential_kind)
    seed_identifiers = mentions.where(is_distinctive).select(
        "value", kind.alias("kind")
    )
    if seeds is not None:
        seed_identifiers = seed_identifiers.unionByName(seeds.select("value", "kind"))
    pattern = F.explode("patterns").alias("pattern")
    edges = mentions.select(pattern, "value", is_distinctive).distinct()
    known_identifiers = discover_identifiers(
        edges.where(is_distinctive).select("pattern", "value"), seed_identifiers, config
    )

    span_keys = ["document", "start", "end", "by_format"]
    context_mentions = skew_join(
        mentions.where(~by_format).drop("kind"), known_identifiers, ["value"], "left"
    )
    context_mentions = context_mentions.withColumn("kind", kind)
    short_mentions = context_mentions.where(
        F.col("kind").isNull() & ~is_distinctive & F.lit(config.passes > 0)
    )
    short_matches = (
        skew_join(
            short_mentions.select(*span_keys, pattern),
            _find_supporting_patterns(edges, known_identifiers, config),
            ["pattern"],
        )
        .groupBy(*span_keys)
        .agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
    )
    span = F.struct("start", "end", "kind", "by_format")
    join_key = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "found")
    spans = (
        mentions.where(by_format)
        .unionByName(
            context_mentions.where(F.col("kind").isNotNull()), allowMissingColumns=True
        )
        .unionByName(short_matches, allowMissingColumns=True)
        .groupBy(F.col("document").alias(join_key))
        .agg(F.sort_array(F.collect_set(span)).alias(spans_col))
    )
    return (
        skew_join(docs.withColumn(join_key, document_key()), spans, [join_key], "left")
        .withColumn(output_col, F.coalesce(spans_col, F.array()))
        .drop(join_key, spans_col)
    )


def _find_supporting_patterns(
    edges: DataFrame, known_identifiers: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return patterns that can classify a short identifier, with ``kind`` and ``confidence``.

    Distinctive and non-distinctive values are scored separately. The short identifier counts as
    one extra value in the distinctive group.
    """
    group_keys = ["pattern", "distinctive"]
    evidence = skew_join(edges, known_identifiers, ["value"]).groupBy(
        *group_keys, "kind"
    )
    evidence = evidence.agg(F.sum("confidence").alias("evidence"))
    smoothed_count = F.col("count") + F.col("distinctive").cast("int") + config.doubt
    return (
        skew_join(evidence, edges.groupBy(*group_keys).count(), group_keys)
        .select(
            "pattern",
            "kind",
            F.round(F.col("evidence") / smoothed_count, 9).alias("confidence"),
        )
        .where(_meets_confidence_threshold(F.col("confidence"), config))
    )


def _extract_mentions(
    docs: DataFrame, seeds: DataFrame | None, credential_names: tuple[str, ...]
) -> DataFrame:
    def extract_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            has_marker_char = pc.match_substring_regex(chunk["text"], "[0-9@=:]")
            candidates = chunk.filter(
                pc.or_(has_marker_char, chunk["sought"].is_valid())
            )
            rows = zip(candidates["text"].to_pylist(), candidates["sought"].to_pylist())
            chunk_mentions = [
                find_mentions(text, credential_names, seed_values or ())
                for text, seed_values in rows
            ]
            yield [candidates["document"], chunk_mentions]

    mentions = map_batches(
        _with_candidate_seeds(
            docs.select(document_key().alias("document"), "text"), seeds
        ),
        extract_from_batches,
        f"document {DOCUMENT_KEY_TYPE}, mentions array<struct<start: int, end: int, "
        "kind: string, value: string, patterns: array<string>, assigned: boolean>>",
    ).select("document", F.inline("mentions"))
    by_format = F.col("kind").isNotNull()
    is_distinctive = by_format | F.col("value").rlike(_DISTINCTIVE_PATTERN)
    return mentions.withColumns({"by_format": by_format, "distinctive": is_distinctive})


def _with_candidate_seeds(texts: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Add ``sought``: the seeds whose anchor token occurs in the text, or null if there are none.

    A seed's anchor is the token it shares with the fewest other seeds.
    """
    if seeds is None:
        return texts.withColumn("sought", F.lit(None).cast("array<string>"))

    def explode_tokens(column: str) -> Column:
        return F.explode(F.array_distinct(extract_words(column, _TOKEN_PATTERN))).alias(
            "token"
        )

    seed_tokens = (
        seeds.select(F.col("value").cast("string"))
        .distinct()
        .select("value", explode_tokens("value"))
    )
    anchor_tokens = (
        skew_join(seed_tokens, seed_tokens.groupBy("token").count(), ["token"])
        .groupBy("value")
        .agg(
            F.min_by("token", F.struct("count", -F.length("token"), "token")).alias(
                "token"
            )
        )
    )
    candidate_seeds = (
        skew_join(
            texts.select("document", explode_tokens("text")), anchor_tokens, ["token"]
        )
        .groupBy("document")
        .agg(F.collect_set("value").alias("sought"))
    )
    return skew_join(texts, candidate_seeds, ["document"], "left")


def _mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(text: str | None, text_spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]) if text_spans else text

    return pa.array(map(mask_text, texts.to_pylist(), spans.to_pylist()), texts.type)
