"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. Pieces are hash-partitioned into shards, so
each shard reflects the corpus's length distribution and is packed independently. Pieces are assigned longest
first to the open sequence with the tightest fit, or to a new sequence of the length with the lowest cost per
token. Finally, each sequence is downsized to the cheapest length that fits its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from rowtide.llm.documents import DOCUMENT_FIELD, Columns, document_key, flat_map_texts
from rowtide.llm.tokens import encode, end_of_text_id
from rowtide.session import shuffle_partitions
from rowtide.storage import materialize, new_work_dir, write_table

_PLACED = f"{DOCUMENT_FIELD}, first_token BIGINT, n_tokens BIGINT, sequence_id BIGINT, offset BIGINT, capacity BIGINT"
_PIECE = "STRUCT<doc_id: BIGINT, first_token: BIGINT, n_tokens: BIGINT, offset: BIGINT>"
_SEQUENCE = (
    f"sequence_id BIGINT, capacity BIGINT, tokens ARRAY<INT>, pieces ARRAY<{_PIECE}>"
)
_COPIES_PER_RUN = 100_000


def training_costs(
    lengths: Sequence[int], fixed: float = 64, attention_parity: int = 49_152
) -> dict[int, float]:
    """Return the cost of each sequence length, in tokens: fixed overhead, a linear term and quadratic attention.

    ``attention_parity`` is the length at which attention costs as much as the rest of the model.
    """
    return {
        length: fixed + length * (1 + length / attention_parity) for length in lengths
    }


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096, 8192))


def pack_documents(
    documents: DataFrame,
    tokenizer: tiktoken.Encoding,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Return a packing plan with one row per document piece. The keys of ``costs`` are the allowed lengths.

    Each row places ``n_tokens`` tokens of ``doc_id``, starting at ``first_token``, at ``offset`` in sequence
    ``sequence_id`` of length ``capacity``. ``text_hash`` distinguishes documents that share an ID. Every input row,
    including duplicates, is packed with one trailing end-of-text token; a null or empty text has only that token.
    The output is deterministic regardless of input row order or file layout.
    """

    def count_tokens(texts: pa.Array, keys: pa.Array) -> Columns:
        return {
            "document": keys,
            "length": [len(encode(tokenizer, text)) for text in texts.to_pylist()],
        }

    def pack_shard(pieces: pa.Table) -> pa.Table:
        return _place(pieces, costs, n_shards)

    longest = max(costs)
    lengths = flat_map_texts(
        documents, count_tokens, f"{DOCUMENT_FIELD}, length BIGINT", document_key()
    )
    starts = sequence(lit(0), col("length") - 1, lit(longest))
    exploded = _explode_copies(lengths.groupBy(*lengths.columns).count()).withColumn(
        "first_token", explode(starts)
    )
    with_sizes = exploded.withColumn(
        "n_tokens", least(col("length") - col("first_token"), lit(longest))
    )
    pieces = materialize(
        with_sizes.select("document", "first_token", "n_tokens", _piece_hash())
    )
    n_shards = max(1, -(-pieces.count() // pieces_per_shard))
    sharded = pieces.withColumn("shard", pmod("draw", lit(n_shards)))
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, _PLACED)
        .selectExpr("document.*", "* EXCEPT (document)")
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer: tiktoken.Encoding,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Return training sequences with ``sequence_id``, ``capacity``, unpadded ``tokens`` and ``pieces`` metadata.

    Produces the same sequences as ``pack_documents`` followed by ``assemble_sequences``. Tokens are shuffled with
    their pieces and assembled within each shard, which avoids a join and a second tokenization pass.
    """
    longest = max(costs)
    token_dtype = np.min_scalar_type(end_of_text_id(tokenizer))

    def split_texts(texts: pa.Array, keys: pa.Array) -> Columns:
        pieces = _tokenize_and_split(tokenizer, longest, texts, keys)
        return {
            **pieces,
            "tokens": [
                np.array(ids, token_dtype).tobytes() for ids in pieces["tokens"]
            ],
        }

    def assemble_shard(pieces: pa.Table) -> pa.Table:
        placements = _place(pieces, costs, n_shards).sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        start_rows = np.flatnonzero(placements["offset"].to_numpy() == 0)
        piece_bounds = np.append(start_rows, len(placements))
        token_bounds = np.append(0, placements["n_tokens"].to_numpy().cumsum())[
            piece_bounds
        ]
        tokens = np.frombuffer(
            b"".join(placements["tokens"].to_pylist()), token_dtype
        ).astype(np.int32)
        metadata = placements.select(["first_token", "n_tokens", "offset"])
        metadata = metadata.add_column(
            0, "doc_id", pc.struct_field(placements["document"], "doc_id")
        )
        list_cols = {
            "tokens": pa.ListArray.from_arrays(token_bounds, tokens),
            "pieces": pa.ListArray.from_arrays(
                piece_bounds, metadata.to_struct_array().combine_chunks()
            ),
        }
        return pa.table(
            {
                name: placements[name].take(start_rows)
                for name in ("sequence_id", "capacity")
            }
            | list_cols
        )

    tokenized = flat_map_texts(
        documents,
        split_texts,
        f"{DOCUMENT_FIELD}, first_token BIGINT, tokens BINARY",
        document_key(),
    )
    piece_counts = write_table(
        tokenized.groupBy(*tokenized.columns).count(),
        new_work_dir(documents.sparkSession, "step"),
    )
    n_shards = max(
        1, -(-(piece_counts.agg(F.sum("count")).first()[0] or 0) // pieces_per_shard)
    )
    singletons = piece_counts.where("count = 1").selectExpr(
        *tokenized.columns, "0L AS copy"
    )
    numbered = singletons.unionByName(_explode_copies(piece_counts.where("count > 1")))
    n_tokens = expr(f"length(tokens) DIV {token_dtype.itemsize}").alias("n_tokens")
    sharded = numbered.select(*tokenized.columns, n_tokens, _piece_hash()).withColumn(
        "shard", pmod("draw", lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(assemble_shard, _SEQUENCE)


def _piece_hash() -> Column:
    return xxhash64("document", "copy", "first_token").alias("draw")


def _place(pieces: pa.Table, costs: Mapping[int, float], n_shards: int) -> pa.Table:
    """Pack one shard, replacing ``draw`` and ``shard`` with ``sequence_id``, ``offset`` and ``capacity``."""
    pieces = pieces.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
    plan = pack(pieces["n_tokens"].to_pylist(), costs)
    plan_cols = {
        "sequence_id": np.array(plan.bins) * n_shards + pieces["shard"].to_numpy(),
        "offset": np.array(plan.offsets),
        "capacity": np.array(plan.capacities)[plan.bins],
    }
    return pa.table(
        {
            name: pieces[name]
            for name in pieces.column_names
            if name not in ("draw", "shard")
        }
        | plan_cols
    )


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times with a zero-based ``copy`` index. Large counts are split across tasks."""
    columns = row_counts.drop("count").columns
    runs = row_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPIES_PER_RUN})) AS run"
    )
    repartitioned = runs.repartition(
        shuffle_partitions(row_counts.sparkSession), *columns, "run"
    )
    copy_indices = sequence("run", least(col("run") + _COPIES_PER_RUN, "count") - 1)
    return repartitioned.select(*columns, explode(copy_indices).alias("copy"))


def _tokenize_and_split(
    tokenizer: tiktoken.Encoding, longest: int, texts: pa.Array, keys: pa.Array
) -> Columns:
    encoded = [encode(tokenizer, text) for text in texts.to_pylist()]
    pieces = [
        (row, start)
        for row, ids in enumerate(encoded)
        for start in range(0, len(ids), longest)
    ]
    return {
        "document": keys.take([row for row, _ in pieces]),
        "first_token": [start for _, start in pieces],
        "tokens": [encoded[row][start : start + longest] for row, start in pieces],
    }


def assemble_sequences(
    documents: DataFrame, placements: DataFrame, tokenizer: tiktoken.Encoding
) -> DataFrame:
    """Build sequences from ``placements``, with ``sequence_id``, ``capacity``, unpadded ``tokens`` and ``offsets``."""
    longest = placements.agg(F.max("n_tokens")).first()[0] or 1
    split_texts = partial(_tokenize_and_split, tokenizer, longest)
    schema = f"{DOCUMENT_FIELD}, first_token BIGINT, tokens ARRAY<INT>"
    pieces = flat_map_texts(
        documents.select("doc_id", "text").distinct(),
        split_texts,
        schema,
        document_key(),
    )
    keyed = placements.withColumn("document", struct("doc_id", "text_hash"))
    joined = keyed.join(pieces, ["document", "first_token"])
    sorted_pieces = sort_array(collect_list(struct("offset", "tokens")))
    sequences = joined.groupBy("sequence_id", "capacity").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences.selectExpr(
        "* EXCEPT (pieces)",
        "flatten(pieces.tokens) AS tokens",
        "pieces.offset AS offsets",
    )


@dataclass(frozen=True)
class Packing:
    """Bin packing result: the bin index and offset of each item, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def pack(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Return the cheapest of several best-fit packings of ``sizes``, which must be in descending order.

    Small bins can have a low cost per token but leave unusable space. Each allowed length is therefore tried
    as the minimum size for new bins, and the plans are compared after downsizing.
    """
    lengths = sorted(costs)
    plans = (best_fit(sizes, costs, lengths[start:]) for start in range(len(lengths)))
    return min(
        plans, key=lambda plan: sum(costs[capacity] for capacity in plan.capacities)
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], bin_sizes: Sequence[int]
) -> Packing:
    bins, offsets, loads, open_bins = [], [], [], []
    remaining = sum(sizes)
    for size in sizes:
        if (best_idx := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free, bin_id = open_bins.pop(best_idx)
        else:
            _, free = min(
                (costs[length] / min(length, remaining), length)
                for length in bin_sizes
                if length >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining -= size
        if free > size:
            insort(open_bins, (free - size, bin_id))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    return Packing(
        bins,
        offsets,
        [next(length for length in by_cost if length >= load) for load in loads],
    )
