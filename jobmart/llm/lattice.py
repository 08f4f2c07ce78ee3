"""Subword segmentation using only relational operators.

Each word is exploded into substrings up to the maximum piece length and joined to the vocabulary.
The matches are the edges of its lattice, which are grouped by word and reduced to the best path.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    decode,
    expr,
    flatten,
    lit,
    lpad,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from jobmart.llm.piece_models import PieceModel

# As in SentencePiece, an out-of-vocabulary character scores this far below the minimum piece score.
_UNKNOWN_PENALTY = 10.0

# `best[n]` is the best path through the first n characters. Edges are sorted by end position, so
# the path an edge extends is already final, and the one it may replace is the last array element.
VITERBI_SQL = """
aggregate(
  edges,
  array(named_struct('score', 0D, 'ids', CAST(array() AS array<int>))),
  (best, edge) -> CASE
    WHEN size(best) > edge.stop AND best[edge.stop].score >= best[edge.start].score + edge.score
    THEN best
    ELSE array_append(
      slice(best, 1, edge.stop),
      named_struct(
        'score', best[edge.start].score + edge.score,
        'ids', array_append(best[edge.start].ids, edge.id)))
  END,
  best -> element_at(best, -1).ids)
"""

# `stops[n]` is the end position of the piece starting at n, or -1. Each step merges using the
# highest-scoring edge that spans exactly two adjacent pieces, choosing the leftmost on a tie.
BPE_MERGE_SQL = """
aggregate(
  sequence(1, element_at(edges, -1).stop),
  sequence(1, element_at(edges, -1).stop),
  (stops, step) -> aggregate(
    edges,
    nullif(edges[0], edges[0]),
    (best, edge) -> if(
      get(stops, stops[edge.start]) = edge.stop AND (best IS NULL OR edge.score > best.score),
      edge,
      best),
    best -> transform(stops, (stop, n) ->
      CASE n WHEN best.start THEN best.stop WHEN stops[best.start] THEN -1 ELSE stop END)),
  stops -> filter(edges, edge -> stops[edge.start] = edge.stop).id)
"""


def segment_words(
    words: DataFrame, keys: list[str], model: PieceModel, path_sql: str
) -> DataFrame:
    """Return the `keys` and token `ids` of each row that has a `word`.

    `keys` must uniquely identify a row. `VITERBI_SQL` selects the segmentation with the highest
    total score, breaking ties by the longest final piece. Out-of-vocabulary characters use byte
    fallback. If the input is partitioned by a subset of the keys, edges are not shuffled.
    """
    spark = words.sparkSession
    max_piece_length = max(map(len, model.pieces))
    ids, scores = zip(*model.pieces.values())
    # Safe to broadcast: the vocabulary size is fixed and independent of the corpus.
    table = pa.table(
        dict(piece=list(model.pieces), id=pa.array(ids, pa.int32()), score=scores)
    )
    vocab = broadcast(spark.createDataFrame(table))

    substrings = (
        words.selectExpr(
            *keys, "word", "explode(sequence(0, length(word) - 1)) AS start"
        )
        .selectExpr(
            *keys, "start", f"substr(word, start + 1, {max_piece_length}) AS rest"
        )
        .selectExpr(
            *keys, "start", "rest", "explode(sequence(1, length(rest))) AS size"
        )
        .selectExpr(*keys, "start", "size", "substr(rest, 1, size) AS piece")
    )
    edge = struct(
        expr("start + size AS stop"),
        "start",
        # Encode an out-of-vocabulary character as -1 - code point until the path is chosen.
        expr("coalesce(id, -1 - ascii(piece)) AS id"),
        coalesce("score", lit(min(scores) - _UNKNOWN_PENALTY)).alias("score"),
    )
    edges = substrings.join(vocab, "piece", "left").where("id IS NOT NULL OR size = 1")
    lattices = edges.groupBy(*keys).agg(sort_array(collect_list(edge)).alias("edges"))
    paths = lattices.select(*keys, expr(path_sql).alias("path"))
    expanded_ids = flatten(
        transform(
            "path", lambda token_id: _ids_with_byte_fallback(token_id, model.byte_ids)
        )
    )
    ids = when(array_min("path") < 0, expanded_ids).otherwise(col("path"))
    return paths.select(*keys, ids.alias("ids"))


def _ids_with_byte_fallback(token_id: Column, byte_ids: list[int]) -> Column:
    """Return `[token_id]` or, if it is negative, the UTF-8 byte ids of the character it encodes."""
    character = decode(unhex(lpad(F.hex(-1 - token_id), 8, "0")), "UTF-32")
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    byte_to_id = split(lit(",".join(map(str, byte_ids))), ",").cast("array<int>")
    fallback_ids = transform(
        hex_bytes, lambda byte: byte_to_id[conv(byte, 16, 10).cast("int")]
    )
    return when(token_id >= 0, array(token_id)).otherwise(fallback_ids)
