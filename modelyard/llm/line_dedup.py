"""Remove lines that nearly repeat an earlier line, by a segment-partition edit join (Li, Deng, Wang and Feng, 2011).

If two lines are within k edits, one of k + 1 segments of the first stands unchanged in the second, close to its
own place. Lines are indexed by their segments and probe that index with the few substrings that can match.
Everything here is DataFrame code; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.binding import bind
from modelyard.llm.edit_distance import within_edit_distance
from modelyard.llm.frames import (
    DOCUMENT,
    document_key,
    join_derived_columns,
    skew_join_aggregate,
    materialize,
    unique_column_name,
)

_BLOCK_BYTES = 2**17
_WIDTH_STEP = 8
# Latin letters from the most to the least common. They are dealt in turn into classes that change about equally often.
_LETTERS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"


def find_repeated_lines(
    docs: DataFrame, edits: int = 2, shortest: int = 30, crowd: int = 16
) -> DataFrame:
    """Add ``clean_text``, the text without the lines that repeat an earlier one, with ``n_lines`` and ``n_removed``.

    Lines end at line feeds, and are ordered by document and then by place. A line repeats an earlier one, removed
    or not, if they are equal, or if both have at least ``shortest`` characters and are within ``edits`` edits.
    Blank lines always stay and are not counted. A null text has no lines and stays null.

    An index entry that more than ``crowd`` lines share is split further. That changes the cost, not the result.
    """
    name = unique_column_name(docs, "rebuilt")
    rebuilt = join_derived_columns(
        docs,
        _find_retained_lines(docs, edits, shortest, crowd),
        lambda found: {name: _rebuild_text(found["own"])},
    )
    return rebuilt.withColumns(
        {part: F.col(name)[part] for part in ("clean_text", "n_lines", "n_removed")}
    ).drop(name)


def drop_repeated_lines(
    docs: DataFrame, edits: int = 2, shortest: int = 30, crowd: int = 16
) -> DataFrame:
    """Replace ``text`` by what :func:`find_repeated_lines` leaves of it, and drop the rows that lose all lines."""
    stays = unique_column_name(docs, "stays")

    def results(found: Column) -> dict[str, Column]:
        had_lines = F.coalesce(_is_non_blank(F.col("text")), F.lit(False))
        return {
            "text": _rebuild_text(found["own"])["clean_text"],
            stays: ~had_lines | (F.array_size(found["own"]) > 0),
        }

    return (
        join_derived_columns(
            docs, _find_retained_lines(docs, edits, shortest, crowd), results
        )
        .filter(F.col(stays))
        .drop(stays)
    )


def _find_retained_lines(
    docs: DataFrame, edits: int, shortest: int, crowd: int
) -> DataFrame:
    """By document, the numbers of the lines that repeat no earlier one."""
    keyed = docs.select(*document_key(), "text")
    distinct = materialize(_distinct_lines(keyed, edits, shortest), "distinct-lines")
    suspects = _fetch_line_features(
        materialize(_find_candidate_lines(distinct, edits, crowd), "shared-keys"),
        keyed,
        edits,
    )
    repeats = (
        _find_near_duplicate_lines(materialize(suspects, "suspect-lines"), edits)
        .select("place.*")
        .withColumnRenamed("line", "near")
    )
    lines = (
        distinct.select("place.*")
        .unionByName(repeats, allowMissingColumns=True)
        .repartition(*DOCUMENT)
    )
    return lines.groupBy(*DOCUMENT).agg(
        F.array_except(F.collect_list("line"), F.collect_list("near")).alias("own")
    )


def _rebuild_text(own: Column) -> Column:
    """The text with only its blank lines and those numbered in ``own``, and the counts of lines."""
    own = F.coalesce(own, F.array())

    def rebuild(lines: Column) -> Column:
        def with_blank(blank: Column) -> Column:
            staying = F.transform(
                F.sort_array(F.concat(own, blank)), lambda number: lines[number]
            )
            count = F.zeroifnull(F.array_size(lines) - F.array_size(blank)).cast("long")
            text = F.array_join(staying, "\n")
            return F.struct(
                text.alias("clean_text"),
                count.alias("n_lines"),
                (count - F.size(own)).alias("n_removed"),
            )

        numbers = F.transform(
            lines, lambda line, number: F.when(~_is_non_blank(line), number)
        )
        return bind(F.array_compact(numbers), with_blank)

    return bind(F.split("text", "\n"), rebuild)


def _is_non_blank(text: Column) -> Column:
    """Whether the text is not blank. Its first character nearly always tells, and spares decoding the rest."""
    return (F.ascii(text) > ord(" ")) | text.rlike(r"[^\x20\x09-\x0D]")


def _distinct_lines(keyed: DataFrame, edits: int, shortest: int) -> DataFrame:
    """The first ``place`` and the ``keys`` of each line. A 128-bit fingerprint is shuffled instead of the text.

    Lines of about the same length have segments of the same width. The keys are the hashes of a line's own segments,
    then those of its other probes, and last, if a few edits could give it another width, the probes for that one.
    """
    text, length, own, other = map(F.col, ("text", "length", "own", "other"))
    lines = keyed.select(
        *DOCUMENT, F.posexplode(F.split(text, "\n")).alias("line", "text")
    ).filter(_is_non_blank(text))
    step = _WIDTH_STEP * (edits + 1)
    below, width, above = (
        ((length + change) / step).cast("int") * _WIDTH_STEP
        for change in (-edits, 0, edits)
    )
    measured = lines.withColumns(
        {"length": F.length(text), "bytes": text.cast("binary")}
    )
    in_own = _probe_hashes(own, edits)
    in_other = _probe_hashes(other, edits)
    keys = (
        F.when(length < shortest, None)
        .when(own == other, in_own)
        .otherwise(F.concat(in_own, in_other))
    )
    described = measured.withColumns(
        {"own": width, "other": below + above - width}
    ).select(
        F.xxhash64(text).alias("high"),
        F.xxhash64(length, text).alias("low"),
        F.struct(F.struct(*DOCUMENT, "line").alias("place"), keys.alias("keys")).alias(
            "first"
        ),
    )
    return (
        described.groupBy("high", "low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _probe_hashes(width: Column, edits: int) -> Column:
    """Hashes of the substrings that could be an intact segment of ``width`` characters, the unmoved ones first.

    Some intact segment has no more edits before it than segments, nor after it. So counted from the nearer end of
    the line, it has moved by no more than its number from that end. Only its outer ``width`` bytes are hashed,
    because bytes are found without walking over the characters before them.
    """
    text, size = F.col("text"), F.length("bytes")

    def probe(segment: int, number: int, shift: int) -> Column:
        is_left = 2 * segment <= edits
        skipped = number * width + shift
        if number:
            part = F.left if is_left else F.right
            skipped = F.when(size == F.col("length"), skipped).otherwise(
                F.octet_length(part(text, skipped))
            )
        start = skipped if is_left else size - skipped - width
        return F.xxhash64(F.lit(segment), F.substring("bytes", start + 1, width))

    numbers = [min(segment, edits - segment) for segment in range(edits + 1)]
    probes = [
        (segment, own, shift)
        for segment, own in enumerate(numbers)
        for shift in range(-own, own + 1)
    ]
    return F.array(
        *(probe(*one) for one in sorted(probes, key=lambda one: one[2] != 0))
    )


def _find_candidate_lines(distinct: DataFrame, edits: int, crowd: int) -> DataFrame:
    """By document, the lines that have a key in common with another line, each with those keys."""
    keys = distinct.select("place.*", F.posexplode("keys").alias("number", "key"))
    shared = keys.groupBy("key").count().filter("count > 1")
    entry = F.struct(
        "key",
        (F.col("number") <= edits).alias("indexed"),
        (F.col("count") > crowd).alias("crowded"),
    )
    by_line = (
        skew_join_aggregate(keys, shared, "key")
        .repartition(*DOCUMENT)
        .groupBy(*DOCUMENT, "line")
    )
    lines = by_line.agg(F.collect_list(entry).alias("entries"))
    return lines.groupBy(*DOCUMENT).agg(
        F.collect_list(F.struct("line", "entries")).alias("wanted")
    )


def _fetch_line_features(wanted: DataFrame, keyed: DataFrame, edits: int) -> DataFrame:
    """Fetch the wanted lines, and describe each by its strands: its characters of one class, in their order."""

    def fetch(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda one: one.withField("text", lines[one["line"]])
        )

    fetched = wanted.join(keyed, list(DOCUMENT)).select(
        *DOCUMENT, bind(F.split("text", "\n"), fetch).alias("lines")
    )
    lines = fetched.dropDuplicates(list(DOCUMENT)).select(*DOCUMENT, F.inline("lines"))
    strands = F.array(
        *(
            F.regexp_replace("text", others, "")
            for others in _negated_class_patterns(2 * edits + 1)
        )
    )
    described = F.transform(
        strands,
        lambda own: F.struct(F.length(own).alias("size"), F.hash(own).alias("hash")),
    )
    return lines.select(
        F.struct(*DOCUMENT, "line").alias("place"),
        "text",
        "entries",
        described.alias("strands"),
    )


def _negated_class_patterns(count: int) -> list[str]:
    """For each class of characters, a pattern for all others. Those beyond Latin-1 are in the last class."""
    alphabet = list(dict.fromkeys([*map(ord, _LETTERS_BY_FREQUENCY), *range(256)]))
    classes = [
        "".join(rf"\x{code:02X}" for code in alphabet[number::count])
        for number in range(count)
    ]
    classes[-1] += r"\x{100}-\x{10FFFF}"
    return [f"[^{members}]+" for members in classes]


def _find_near_duplicate_lines(suspects: DataFrame, edits: int) -> DataFrame:
    """The places of the lines that are within ``edits`` of an earlier line."""
    # An edit changes at most two of the 2k + 1 strands. One is intact, so a crowded entry can be split by strand.
    by_strand = F.transform(
        "strands", lambda strand, number: F.xxhash64("key", number, strand["hash"])
    )
    bucket = F.explode(
        F.when(F.col("crowded"), by_strand).otherwise(F.array("key"))
    ).alias("bucket")
    line = F.struct("place", F.col("strands.size").alias("sizes")).alias("line")
    probes = suspects.select("*", F.inline("entries")).select(
        bucket, line, "text", "indexed", "crowded"
    )
    sparse = probes.filter("NOT crowded")
    crowds = probes.filter("crowded")

    # In a crowd a line first meets only the earliest. That settles most near copies in linear time.
    index = sparse.filter("indexed").select("bucket", F.col("line").alias("earlier"))
    leaders = (
        crowds.filter("indexed").groupBy("bucket").agg(F.min("line").alias("earlier"))
    )
    candidates = sparse.join(index, "bucket").unionByName(
        skew_join_aggregate(crowds, leaders, "bucket")
    )
    likely = candidates.filter(
        _is_candidate_duplicate(F.col("line"), F.col("earlier"), edits)
    )
    pairs = likely.select(
        "line.place", F.col("earlier.place").alias("source")
    ).distinct()
    texts = suspects.select("place", "text")
    both = pairs.join(texts.toDF("source", "source_text"), "source").join(
        texts, "place"
    )
    found = materialize(
        both.filter(
            within_edit_distance(F.col("text"), F.col("source_text"), edits)
        ).select("place"),
        "repeats",
    )

    waiting = crowds.join(found, F.col("line.place") == F.col("place"), "left_anti")
    return found.union(
        materialize(
            _find_duplicates_in_hot_buckets(waiting, crowds.filter("indexed"), edits),
            "repeats",
        )
    )


def _find_duplicates_in_hot_buckets(
    waiting: DataFrame, index: DataFrame, edits: int
) -> DataFrame:
    """Deal each bucket into blocks of bounded size, and let a line search each of them until it finds a match."""
    count = F.ceil(F.sum(F.octet_length("text")) / _BLOCK_BYTES).alias("blocks")
    sizes = (
        index.groupBy("bucket")
        .agg(count, F.count("*").alias("lines"))
        .filter("lines > 1")
    )
    own_block = F.xxhash64("bucket", F.pmod(F.xxhash64("line.place"), "blocks")).alias(
        "block"
    )
    members = F.collect_list(F.struct("line", "text")).alias("members")
    blocks = skew_join_aggregate(index, sizes, "bucket").groupBy(own_block).agg(members)
    every_block = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda number: F.xxhash64("bucket", number),
    )
    visits = skew_join_aggregate(waiting, sizes, "bucket").select(
        "line", "text", F.explode(every_block).alias("block")
    )

    def is_source(other: Column) -> Column:
        return _is_candidate_duplicate(
            F.col("line"), other["line"], edits
        ) & within_edit_distance(F.col("text"), other["text"], edits)

    return (
        skew_join_aggregate(visits, blocks, "block")
        .filter(F.exists("members", is_source))
        .select("line.place")
        .distinct()
    )


def _is_candidate_duplicate(line: Column, other: Column, edits: int) -> Column:
    """Whether ``other`` is earlier, and the strands have neither gained nor lost more than ``edits`` characters."""
    changes = [
        line["sizes"][strand] - other["sizes"][strand]
        for strand in range(2 * edits + 1)
    ]
    gained, lost = (
        sum(F.greatest(sign * change, F.lit(0)) for change in changes)
        for sign in (1, -1)
    )
    return (other["place"] < line["place"]) & (gained <= edits) & (lost <= edits)
