"""Removal of text that repeats across documents, exact to the byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also stands in a
document with a smaller doc_id. Finding such strings by sorting every suffix of
the corpus would order mostly text that is unique or copied whole, so the
corpus is parsed first:

* equal texts are found by their digest; all but the first are repeats as a whole;
* rolling-hash triggers cut the other texts into overlapping phrases. A trigger is the
  smallest hash among the 20-byte grams of a string, so equal strings have equal
  triggers, and every string of ``LENGTH`` bytes starts in exactly one phrase;
* only phrases whose trigger stands in several documents can hold repeats. They
  meet by trigger. There, the suffixes of the *distinct* phrases (the dictionary)
  are put in order by their first ``LENGTH`` bytes, and the parse, which
  tells the documents of each phrase, gives the first document of each suffix;
* a trigger that very many documents have does not meet in one place: the
  strings of its phrases are aggregated one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm.idsets import flag_ids, with_ids
from pagelake.llm.shingles import mixed, prefix_hashes
from pagelake.llm.textbytes import byte_chunks, owners
from pagelake.sources.lake import shared_root

LENGTH = 50
GRAM = 20
#: Phrases that one task orders at a time, about.
PHRASES = 50_000
#: Documents up to which the phrases of one trigger are ordered together.
TOGETHER = 100_000
_TRIGGER_BITS = np.uint64(16)


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigger hash, first and last start of the strings of each phrase; the phrase's bytes run to ``last + LENGTH``."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums, inverse = prefix_hashes(data)
    grams = len(data) - GRAM + 1
    hashes = mixed((sums[GRAM : grams + GRAM] - sums[:grams]) * inverse[:grams])
    # the smallest hash of each string's grams, the leftmost of equal ones: hash above, position below
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    reach, width = LENGTH - GRAM + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
    trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = owners(offsets)
    whole = text[:count] == text[LENGTH - 1 :]
    fresh = whole.copy()
    fresh[1:] &= ~whole[:-1] | (trigger[1:] != trigger[:-1]) | (text[1:count] != text[: count - 1])
    first = np.flatnonzero(fresh)
    ends = np.flatnonzero(whole & np.concatenate([fresh[1:] | ~whole[1:], [True]]))
    return hashes[trigger[first]] >> _TRIGGER_BITS, first, ends


def triggers(texts: DataFrame) -> DataFrame:
    """trigger and doc_id, once for each trigger of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for begin, data, offsets in byte_chunks(batch["text"]):
                found, start, _ = phrases(data, offsets)
                text = np.searchsorted(offsets, start, side="right") - 1
                order = np.lexsort((found, text))
                found, text = found[order], text[order]
                new = (np.diff(found, prepend=~found[:1]) != 0) | (np.diff(text, prepend=-1) != 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[new].view(np.int64)), pa.array(ids[begin + text[new]])], ["trigger", "doc_id"]
                )

    return texts.select("doc_id", "text").mapInArrow(find, "trigger long, doc_id long")


def distinct_phrases(text: np.ndarray, trigger: np.ndarray, start: np.ndarray, body: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """One row number per distinct phrase of each text, and all starts of that phrase in the text."""
    same = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + trigger
    if len(np.unique(same)) == len(same):
        return np.arange(len(same)), pa.ListArray.from_arrays(np.arange(len(same) + 1, dtype=np.int32), pa.array(start))
    codes = body.dictionary_encode().indices.to_numpy()
    order = np.lexsort((codes, text))
    heads = np.flatnonzero((np.diff(text[order], prepend=-1) != 0) | (np.diff(codes[order], prepend=-1) != 0))
    return order[heads], pa.ListArray.from_arrays(np.append(heads, len(order)).astype(np.int32), pa.array(start[order]))


def shared_phrases(texts: DataFrame, shared_triggers: str) -> DataFrame:
    """trigger, doc_id, text_key, starts and bytes of each text's distinct phrases with a trigger in the column ``shared_triggers``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, shared = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy(), batch["shared"]
            for begin, data, offsets in byte_chunks(batch["text"]):
                found, start, last = phrases(data, offsets)
                wanted = shared.slice(begin, len(offsets) - 1).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                keep = np.isin(found, wanted)
                found, start, last = found[keep], start[keep], last[keep]
                text, size = np.searchsorted(offsets, start, side="right") - 1, last - start + LENGTH
                ends = np.concatenate(([0], np.cumsum(size)))
                joined = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
                body = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(joined)])
                once, starts = distinct_phrases(text, found, start - offsets[text], body)
                found, text = found[once], text[once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(ids[begin + text]), pa.array(keys[begin + text]), starts, body.take(pa.array(once))],
                    ["trigger", "doc_id", "text_key", "starts", "phrase"],
                )

    kinds = "trigger long, doc_id long, text_key long, starts array<long>, phrase binary"
    return texts.select("doc_id", "text_key", "text", F.col(shared_triggers).alias("shared")).mapInArrow(cut, kinds)


def strings(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, place in the phrase and content hash of every string of ``LENGTH`` bytes."""
    bodies = bodies.to_pylist()
    size = np.array([len(x) for x in bodies], np.int64)
    data = np.frombuffer(b"".join(bodies), np.uint8)
    count = size - LENGTH + 1
    owner = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
    at = (np.cumsum(size) - size)[owner] + place
    sums, inverse = prefix_hashes(data)
    return owner, place, (sums[at + LENGTH] - sums[at]) * inverse[at]


_RUNS = "doc_id long, text_key long, starts array<long>, start long, stop long"


def repeated_runs(group: pa.Table) -> pa.Table:
    """The bytes, from start to stop after each of ``starts``, that the phrases of a group share with a smaller doc_id."""
    doc = group["doc_id"].to_numpy()
    # the dictionary: each distinct phrase once, with the first document that has it
    entries = group["phrase"].combine_chunks().dictionary_encode()
    entries = entries.combine_chunks() if isinstance(entries, pa.ChunkedArray) else entries
    entry = entries.indices.to_numpy()
    first_doc = np.full(len(entries.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, entry, doc)
    # its suffixes of full length, ordered by content
    owner, _, content = strings(entries.dictionary)
    suffixes = np.bincount(owner, minlength=len(first_doc))
    begin = np.cumsum(suffixes) - suffixes
    order = np.argsort(content, kind="stable")
    heads = np.flatnonzero(np.diff(content[order], prepend=~content[order[:1]]) != 0)
    earliest = np.empty(len(order), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(first_doc[owner[order]], heads), np.diff(np.append(heads, len(order))))
    # back to the parse: every phrase of a document, against that document
    rows = np.repeat(np.arange(len(doc)), suffixes[entry])
    place = np.arange(len(rows)) - np.repeat(np.cumsum(suffixes[entry]) - suffixes[entry], suffixes[entry])
    repeated = earliest[begin[entry[rows]] + place] < doc[rows]
    rows, place = rows[repeated], place[repeated]
    opens = (np.diff(rows, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1)
    closes = np.append(opens[1:], True) if len(opens) else opens
    found = group.select(["doc_id", "text_key", "starts"]).take(pa.array(rows[opens]))
    return found.append_column("start", pa.array(place[opens])).append_column("stop", pa.array(place[closes] + LENGTH))


def common_runs(found: DataFrame) -> DataFrame:
    """The same runs as ``repeated_runs``, for phrases too many to meet in one place: one run per repeated string."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, place, content = strings(batch["phrase"])
            rows = batch.select(["doc_id", "text_key", "starts"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(place), pa.array(content.view(np.int64))], [*rows.schema.names, "start", "content"])

    single = found.mapInArrow(split, "doc_id long, text_key long, starts array<long>, start long, content long").checkpoint()
    earliest = single.groupBy("content").agg(F.min("doc_id").alias("first"))
    repeated = single.join(earliest, "content").where(F.col("first") < F.col("doc_id"))
    return repeated.select("doc_id", "text_key", "starts", "start", (F.col("start") + LENGTH).alias("stop"))


def maximal_runs(found: pa.Array) -> pa.Array:
    """The disjoint byte ranges (start, stop) that each row's runs (starts, start, stop) cover together, in order.

    Works on whole columns; as Python objects, the runs of a batch would take many times their size.
    """
    runs = found.flatten()
    starts, start, stop = runs.flatten()
    run = np.repeat(np.arange(len(runs)), starts.value_lengths().to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))[run]
    phrase = starts.flatten().to_numpy(zero_copy_only=False)
    begin, end = phrase + start.to_numpy(zero_copy_only=False)[run], phrase + stop.to_numpy(zero_copy_only=False)[run]
    order = np.lexsort((begin, row))
    # rows are laid end to end with a gap, so that one running maximum serves them all
    shift = row[order] * (end.max(initial=0) + 2)
    begin, reach = begin[order] + shift, np.maximum.accumulate(end[order] + shift)
    heads = np.flatnonzero(np.concatenate(([True], begin[1:] > reach[:-1]))[: len(begin)])
    last = np.append(heads[1:], len(begin))[: len(heads)] - 1
    offsets = np.searchsorted(row[order][heads], np.arange(len(found) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([pa.array(begin[heads] - shift[heads]), pa.array(reach[last] - shift[last])], ["start", "stop"])
    )


def without_runs(text: str | None, runs: list[dict]) -> tuple[int, int, bytes]:
    """Bytes removed, removed runs, and the remaining bytes."""
    data = (text or "").encode()
    begins, ends = [0, *(r["stop"] for r in runs)], [*(r["start"] for r in runs), len(data)]
    kept = b"".join(data[begin:end] for begin, end in zip(begins, ends))
    return len(data) - len(kept), len(runs), kept


_CUT = "n_removed long, n_spans long, kept binary"


def find_repeats(texts: DataFrame, together: int = TOGETHER) -> DataFrame:
    """doc_id, text_key and ``runs`` (start, stop), the maximal runs of repeated bytes, of every text that has any.

    ``texts`` has doc_id, text_key (a hash that tells apart the texts of a repeated doc_id) and text.
    """
    long_ones = texts.where(F.octet_length("text") >= LENGTH)
    digests = long_ones.select("doc_id", "text_key", F.octet_length("text").alias("stop"), F.unhex(F.sha2("text", 256)).alias("digest")).checkpoint()
    earliest = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = digests.join(earliest, "digest").where(F.col("first") < F.col("doc_id"))
    whole = copies.select("doc_id", "text_key", F.array(F.lit(0).cast("long")).alias("starts"), F.lit(0).cast("long").alias("start"), F.col("stop").cast("long")).distinct()
    fresh = with_ids(long_ones, earliest.select(F.col("first").alias("doc_id")))

    same = Window.partitionBy("trigger")
    few = F.col("documents") <= together
    shared = (
        triggers(fresh)
        .withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same), "documents": F.count("doc_id").over(same)})
        .where(F.col("low") != F.col("high"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(few, F.col("trigger"))).alias("shared"), F.collect_set(F.when(~few, F.col("trigger"))).alias("common"))
        .checkpoint()
    )
    count, common = shared.agg(*[F.coalesce(F.sum(F.size(x)), F.lit(0)) for x in ("shared", "common")]).first()
    bucket = F.pmod("trigger", F.lit(count // PHRASES + 1)).alias("bucket")
    cut = with_ids(fresh, shared).join(shared, "doc_id")
    met = shared_phrases(cut, "shared").select(bucket, "doc_id", "text_key", "starts", "phrase").groupBy("bucket")
    found = whole.unionByName(met.applyInArrow(repeated_runs, _RUNS))
    if common:
        found = found.unionByName(common_runs(shared_phrases(cut.where(F.size("common") > 0), "common")))
    runs = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("starts", "start", "stop")).alias("runs"))

    @F.arrow_udf("array<struct<start: long, stop: long>>")
    def merged(found_runs: pa.Array) -> pa.Array:
        return maximal_runs(found_runs)

    return runs.withColumn("runs", merged("runs")).checkpoint()


def cut_repeats(documents: DataFrame, together: int = TOGETHER) -> DataFrame:
    """The documents with ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes that remain of ``text``.

    Null texts count as empty. Repeats within one document stay, as do those
    among rows of one doc_id; a row without doc_id counts as later than all
    others. Columns of those three names in the input are replaced. ``together``
    is the number of documents up to which one trigger's phrases are ordered in
    one task; it does not change the result.
    """
    shared_root(documents.sparkSession)
    columns = [c for c in documents.columns if c not in ("n_removed", "n_spans", "kept")]
    last = F.lit((1 << 63) - 1)
    # the input's own columns travel as one, so that none can clash with a helper column
    keyed = documents.select(
        F.struct(*columns).alias("_row"), F.coalesce(F.col("doc_id").cast("long"), last).alias("_id"), F.xxhash64("text").alias("_key")
    )
    runs = find_repeats(keyed.select(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), "_row.text"), together)
    runs = runs.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("runs").alias("_runs"))

    @F.arrow_udf(_CUT)
    def cut(text: pa.Array, found_runs: pa.Array) -> pa.Array:
        parts = [without_runs(t, r or []) for t, r in zip(text.to_pylist(), found_runs.to_pylist())]
        removed, spans, kept = zip(*parts) if parts else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"]
        )

    # texts without repeats need no join, so they are never shuffled
    flagged = flag_ids(keyed, runs, "_found", "_id")
    whole = flagged.where(~F.col("_found")).select(
        "_row.*", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.coalesce("_row.text", F.lit("")).cast("binary").alias("kept"),
    )
    shorter = flagged.where("_found").join(runs, ["_id", "_key"], "left").withColumn("_cut", cut("_row.text", "_runs"))
    return whole.unionByName(shorter.select("_row.*", "_cut.n_removed", "_cut.n_spans", "_cut.kept"))


def keep_first_passages(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``; those with no text left go.

    A character of which a repeat took some bytes goes whole. ``n_chars``, if
    there, is brought up to date.
    """
    rest = F.call_function("try_validate_utf8", F.col("kept").cast("string"))
    cut = cut_repeats(documents)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.coalesce(rest, F.call_function("make_valid_utf8", F.col("kept").cast("string"))))
    out = cut.where((F.col("n_removed") == 0) | (F.octet_length("kept") > 0)).withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text")).cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)
