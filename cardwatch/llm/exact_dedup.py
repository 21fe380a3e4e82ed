"""Exact deduplication by chunk manifest, using only built-in Spark functions.

Texts are split with content-defined chunking, so an edit or a shared passage does not shift other chunk boundaries.
A text's manifest (the `recipe` column) is the ordered list of its chunk IDs. Chunk contents are shuffled once, after
map-side deduplication, to check for ID collisions. After that, equal manifests guarantee equal texts, so only the
manifests are shuffled, at about 1/60 of the text size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.documents import document_key, filter_by_document_keys, text_or_empty
from cardwatch.operators.joins import join_salted
from cardwatch.sources.folders import materialize

ID_BYTES = 16

# A phrase ends at a line or sentence boundary, or after 256 characters.
_PHRASE_PATTERN = r"(?s)[^\n.。]{0,255}."
_MEAN_PHRASES_PER_CHUNK = 16
_MAX_PHRASES_PER_CHUNK = 128
_DIGEST_BYTES = 32


def with_chunks(docs: DataFrame) -> DataFrame:
    """Split each text into chunks, returning the row's key as `doc`, its `text` and its `chunks`.

    About one phrase in 16, selected by hash, starts a new chunk, and chunks are capped at 128 phrases. Empty text has
    no chunks. Text that is not valid UTF-8 becomes a single chunk, since regex matching would alter its bytes.
    """
    text, phrases, boundaries, starts = map(
        F.col, ("text", "phrases", "cuts", "starts")
    )

    def get_end_offset(offsets: Column, index: Column) -> Column:
        return F.coalesce(F.get(offsets, index + 1), F.size(phrases))

    def mark_boundary(phrase: Column, index: Column) -> Column:
        return F.when(
            (index == 0) | (F.xxhash64(phrase) % _MEAN_PHRASES_PER_CHUNK == 0), index
        )

    def split_oversized_chunk(boundary: Column, index: Column) -> Column:
        return F.sequence(
            boundary,
            get_end_offset(boundaries, index) - 1,
            F.lit(_MAX_PHRASES_PER_CHUNK),
        )

    def build_chunk(start: Column, index: Column) -> Column:
        return F.concat_ws(
            "", F.slice(phrases, start + 1, get_end_offset(starts, index) - start)
        )

    split = F.when(
        F.is_valid_utf8(text), F.regexp_extract_all(text, F.lit(_PHRASE_PATTERN), 0)
    ).otherwise(F.array(text))
    return (
        docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
        .withColumn("phrases", split)
        .withColumn("cuts", F.array_compact(F.transform(phrases, mark_boundary)))
        .withColumn("starts", F.flatten(F.transform(boundaries, split_oversized_chunk)))
        .select("doc", "text", F.transform(starts, build_chunk).alias("chunks"))
    )


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * id_bytes))


def distinct_chunks(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Return each distinct `chunk` with its `chunk_id`, the first `id_bytes` bytes of its SHA-256."""
    # With a plain explode, Spark would chunk every text a second time just to check that the array is non-empty.
    chunks = (
        with_chunks(docs)
        .select(F.explode_outer("chunks").alias("chunk"))
        .filter("chunk is not null")
        .distinct()
    )
    return chunks.select(_chunk_id(F.col("chunk"), id_bytes).alias("chunk_id"), "chunk")


def find_collision_free_id_bytes(docs: DataFrame, id_bytes: int = ID_BYTES) -> int:
    """Double `id_bytes` until no chunk IDs in `docs` collide, and return the resulting width."""
    while (
        not distinct_chunks(docs, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256")
        id_bytes *= 2
    return id_bytes


def build_chunk_manifests(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Return each row's key as `doc`, its manifest of collision-free chunk IDs as `recipe`, and its `text_sha256`."""
    id_width = find_collision_free_id_bytes(docs, id_bytes)
    manifest = F.transform("chunks", lambda chunk: _chunk_id(chunk, id_width))
    return with_chunks(docs).select(
        "doc", manifest.alias("recipe"), F.sha2("text", 256).alias("text_sha256")
    )


def find_exact_duplicate_groups(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size` (row count), `kept` and `text_sha256` for each row.

    Texts are compared byte for byte, with null treated as empty. Each group keeps its largest `doc_id`, or a null ID
    if it has no other. Rows with the same ID and text count as one document and get the same result.
    """
    manifests = materialize(
        build_chunk_manifests(docs, id_bytes).select(
            "doc.doc_id", "recipe", "text_sha256"
        )
    )
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return join_salted(manifests, groups, ["recipe"]).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per group (the largest `doc_id`) with all its columns."""
    max_key = F.max_by("doc", F.struct("doc.doc_id", "doc.text_hash")).alias("doc")
    return filter_by_document_keys(
        docs,
        materialize(
            build_chunk_manifests(docs, id_bytes)
            .groupBy("recipe")
            .agg(max_key)
            .select("doc")
        ),
    )
