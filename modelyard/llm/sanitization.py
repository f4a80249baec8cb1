"""Redact PII and the co-occurring terms that could re-identify it (Sánchez, Batet and Viejo, 2013).

An identifier e has information content IC(e) = -log p(e). A term t discloses PMI(e; t) = log p(e, t) / (p(e) p(t))
of it, with all probabilities estimated from corpus document frequencies. A name that only ever occurs with one
address fully discloses it, even if the address is masked. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.binding import bind
from modelyard.llm.frames import (
    DOCUMENT,
    document_key,
    join_derived_columns,
    skew_join_aggregate,
    materialize,
)
from modelyard.llm.identifiers import IDENTIFIER_RULES, find_identifiers, has_identifier
from modelyard.session import parallelism

SPAN_KINDS = (*(rule.name for rule in IDENTIFIER_RULES), "generalized", "removed")

_TERM = r"[\p{L}\p{M}]++"
_FINDINGS = (
    "array<struct<start: int, order: int, end: int, kind: string, replacement: string>>"
)


def sanitize(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    support: int = 1,
    *,
    stem_length: int = 2,
) -> DataFrame:
    """Add ``spans``, the ranges to redact, and ``clean_text``, the redacted text.

    Identifiers are replaced by their kind, e.g. ``[email]``. A term (a run of letters) is redacted throughout a text
    if it discloses more than the fraction ``max_disclosure`` of the information content of any identifier in that
    text, and co-occurs with it in at least ``support`` distinct texts. It is generalised to its first ``stem_length``
    letters if that prefix is common enough to be safe, and removed otherwise. Texts without identifiers are
    unchanged, and nulls are preserved.

    A span is ``(kind, start, end)`` in characters. Spans may overlap, and sort by start, then in ``SPAN_KINDS`` order.
    """
    kind, value = F.col("kind"), F.col("value")
    normalized = F.when(
        kind.isin("card", "phone"), F.regexp_replace(value, "[^0-9]+", "")
    ).otherwise(F.lower(value))
    pii_docs = materialize(
        docs.select("doc_id", "text").filter(has_identifier(F.col("text"))),
        "private-texts",
    )
    mentions = materialize(
        find_identifiers(pii_docs).withColumn("entity", F.xxhash64(kind, normalized)),
        "identifiers",
    )
    texts = pii_docs.select(*document_key(), "text").repartition(
        parallelism(docs.sparkSession), *DOCUMENT
    )
    texts = texts.dropDuplicates(list(DOCUMENT))
    risky_terms = materialize(
        _find_revealing_terms(
            docs, texts, mentions, max_disclosure, support, stem_length
        ),
        "revealing-terms",
    )

    span_cols = [*DOCUMENT, "kind", "start", "end", "replacement"]
    identifier_spans = mentions.withColumn(
        "replacement", F.concat(F.lit("["), kind, F.lit("]"))
    ).select(span_cols)
    term_spans = _term_occurrences(
        texts.join(risky_terms, list(DOCUMENT), "semi")
    ).join(risky_terms, [*DOCUMENT, "term"])
    kind_order = F.array_position(F.lit(list(SPAN_KINDS)), kind).cast("int")
    all_spans = identifier_spans.union(term_spans.select(span_cols)).withColumn(
        "order", kind_order
    )
    # A term inside an identifier is already masked, so it needs no separate span.
    is_identifier = F.col("order") <= len(IDENTIFIER_RULES)
    window = Window.partitionBy(*DOCUMENT).orderBy("start")
    all_spans = all_spans.withColumn(
        "masked_to",
        F.max(F.when(is_identifier, F.col("end")).otherwise(0)).over(window),
    )
    spans_by_doc = all_spans.filter(
        is_identifier | (F.col("end") > F.col("masked_to"))
    ).groupBy(*DOCUMENT)
    finding = F.struct("start", "order", "end", "kind", "replacement")
    doc_findings = spans_by_doc.agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )

    def build_output_columns(joined: Column) -> dict[str, Column]:
        findings = F.coalesce(joined["findings"], F.array().cast(_FINDINGS))
        spans = F.transform(
            findings,
            lambda x: F.struct(
                *(x[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        return {
            "spans": spans,
            "clean_text": F.when(
                F.size(findings) > 0, _apply_replacements(findings)
            ).otherwise(F.col("text")),
        }

    return join_derived_columns(docs, doc_findings, build_output_columns)


def _distinct_terms() -> Column:
    """Explode the text into distinct terms, lowercasing each separately because sigma's casing depends on context."""
    terms = F.transform(
        F.regexp_extract_all("text", F.lit(_TERM), 0), lambda term: F.lower(term)
    )
    return F.explode(F.array_distinct(terms)).alias("term")


def _term_occurrences(texts: DataFrame) -> DataFrame:
    """Return one row per term occurrence, with its character offsets."""
    gaps = F.split("text", _TERM).alias("gap")
    words = F.regexp_extract_all("text", F.lit(_TERM), 0).alias("word")
    tokens = texts.select(
        *DOCUMENT, F.posexplode(F.arrays_zip(gaps, words)).alias("number", "step")
    )
    word = F.col("step.word")
    window = Window.partitionBy(*DOCUMENT).orderBy("number")
    end = F.sum(F.length("step.gap") + F.length(word)).over(window).cast("int")
    with_offsets = tokens.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length(word)
    )
    return with_offsets.select(
        *DOCUMENT, F.lower(word).alias("term"), "start", "end"
    ).filter("term IS NOT NULL")


def _entities_by_document(mentions: DataFrame) -> DataFrame:
    """Return one row per document and entity, with the entity's document frequency in ``with_entity``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are merged. Otherwise
    a directory of many names and addresses would produce their full cross product.
    """
    doc_entities = mentions.select(*DOCUMENT, "copies", "entity").distinct()
    agg_exprs = F.sum("copies").alias("with_entity"), F.bit_xor(
        F.xxhash64(*DOCUMENT)
    ).alias("held_by")
    with_counts = skew_join_aggregate(
        doc_entities, doc_entities.groupBy("entity").agg(*agg_exprs), "entity"
    )
    return with_counts.select(
        *DOCUMENT, "copies", F.col("held_by").alias("entity"), "with_entity"
    ).distinct()


def _find_revealing_terms(
    docs: DataFrame,
    texts: DataFrame,
    mentions: DataFrame,
    max_disclosure: float,
    support: int,
    stem_length: int,
) -> DataFrame:
    """Find each text's terms that exceed the disclosure limit, with their redaction ``kind`` and ``replacement``."""
    term_counts = materialize(
        docs.select(_distinct_terms())
        .groupBy("term")
        .agg(F.count("*").alias("with_term")),
        "terms",
    )
    # A stem's most frequent term gives a conservative lower bound on the stem's document frequency.
    prefix = F.left("term", F.lit(stem_length))
    stem_counts = term_counts.groupBy(F.xxhash64(prefix).alias("stem")).agg(
        F.max("with_term").alias("with_stem")
    )
    num_docs = docs.count()

    def information(count_col: str) -> Column:
        return F.log2(num_docs / F.col(count_col))

    def exceeds_max_pmi(joint_count_col: str) -> Column:
        return (
            information("with_entity")
            + information("with_term")
            - information(joint_count_col)
            > max_pmi
        )

    max_pmi = max_disclosure * information("with_entity")
    doc_terms = texts.select(*DOCUMENT, _distinct_terms()).join(term_counts, "term")
    # Prune before counting: most terms are too common to disclose an entity even if they occur in all of its documents.
    candidates = materialize(
        doc_terms.join(_entities_by_document(mentions), list(DOCUMENT)).filter(
            exceeds_max_pmi("with_entity")
        ),
        "suspect-terms",
    )
    grouped = candidates.groupBy("entity", "term", "with_entity", "with_term")
    pairs = grouped.agg(
        F.sum("copies").alias("with_both"), F.count_distinct("variant").alias("texts")
    )
    pairs = pairs.filter(
        (F.col("texts") >= support) & exceeds_max_pmi("with_both")
    ).withColumn("stem", F.xxhash64(prefix))
    # A stem's PMI with any entity is bounded by the stem's own information content.
    is_safe = (F.length("term") > stem_length) & (information("with_stem") <= max_pmi)
    pairs = materialize(
        skew_join_aggregate(pairs, stem_counts, "stem").select(
            "entity", "term", is_safe.alias("safe")
        ),
        "revealing-pairs",
    )

    # If a term discloses several entities in a text, apply the strictest redaction.
    by_doc_term = candidates.join(pairs, ["entity", "term"]).groupBy(*DOCUMENT, "term")
    return by_doc_term.agg(
        F.when(F.every("safe"), "generalized").otherwise("removed").alias("kind"),
        F.when(F.every("safe"), F.concat(prefix, F.lit("*")))
        .otherwise("[removed]")
        .alias("replacement"),
    )


def _apply_replacements(findings: Column) -> Column:
    """Replace each finding in the text. Slicing fixed-width UTF-32 avoids scanning the preceding characters."""

    def rewrite(bound: Column) -> Column:
        utf32, ends = bound["wide"], bound["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(bom, F.substring(utf32, 4 * start + 1, 4 * (end - start))),
                "UTF-32",
            )

        segments = F.transform(
            findings,
            lambda x, i: F.concat(slice_text(ends[i], x["start"]), x["replacement"]),
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.element_at(ends, -1), F.length("text")),
        )

    # Prepend a byte-order mark so that the decoder does not strip a leading U+FEFF from the text.
    bom = F.lit("\ufeff".encode("utf-32-be"))
    ends = F.array_prepend(F.sort_array(findings["end"]), 0)
    return bind(
        F.struct(
            F.encode(F.make_valid_utf8("text"), "UTF-32").alias("wide"),
            ends.alias("ends"),
        ),
        rewrite,
    )
