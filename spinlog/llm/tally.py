"""Aggregate a one-byte value per fingerprint across a corpus, and return to each sender the results for its keys.

One row per n-gram would be ten times the size of the text. Instead, each sender packs its distinct fingerprints into
one array per hash bucket, and the bucket replies with one byte per fingerprint, in request order.

With very many buckets, those arrays would shrink to single entries, and a hot key shared by every sender would skew its
bucket. In that case messages pass through relays, each of which pre-aggregates a subset of senders for a range of
buckets. Each node exchanges messages with at most roughly ``fan_out`` others, so arrays stay long and group sizes stay
bounded at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spinlog.llm.kernels.arrays import to_binary_array, flatten_bytes
from spinlog.llm.tasks import ColumnBatch, map_cogroups, map_groups
from spinlog.session import checkpoint

FAN_OUT = 2**14
MESSAGE_SCHEMA = "sender long, bucket long, routes binary, keys binary, values binary"

_REPLY_SCHEMA = "sender long, bucket long, values binary"

# Takes each entry's dictionary code (equal keys share a code) and byte value. Returns one aggregated byte per code.
Combiner = Callable[[np.ndarray, np.ndarray], np.ndarray]


class KeyValueEntries(NamedTuple):
    """Distinct ``keys`` with one-byte ``values``, sorted by their 32-bit routing hashes in ``routes``."""

    routes: np.ndarray
    keys: np.ndarray
    values: np.ndarray


class BucketAggregator:
    """Aggregates entries across at least ``buckets`` hash buckets, in as few hops as ``fan_out`` allows."""

    def __init__(self, buckets: int, fan_out: int = FAN_OUT):
        self._hops = next(
            hops for hops in count(1) if max(fan_out, 2) ** hops >= buckets
        )
        self._width = math.ceil(buckets ** (1 / self._hops))

    def messages(
        self, sender: int, entries: KeyValueEntries, hop: int = 1
    ) -> ColumnBatch:
        """Pack a sender's entries into one ``MESSAGE_SCHEMA`` row per non-empty bucket."""
        bucket_ids = (entries.routes.astype(np.uint64) * self._width**hop >> 32).view(
            np.int64
        )
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        offsets = np.append(starts, len(bucket_ids))
        is_last_hop = hop == self._hops
        return {
            "sender": np.full(len(starts), sender),
            "bucket": bucket_ids[starts],
            "routes": (
                pa.nulls(len(starts))
                if is_last_hop
                else to_binary_array(entries.routes.astype(np.uint32), offsets)
            ),
            "keys": to_binary_array(entries.keys, offsets),
            "values": to_binary_array(entries.values.astype(np.uint8), offsets),
        }

    def replies(
        self, messages: DataFrame, combine: Combiner, hop: int = 1
    ) -> DataFrame:
        """Return one reply per message, with its ``sender``, its ``bucket`` and its entries' aggregated ``values``."""

        def aggregate_bucket(requests: pa.Table) -> ColumnBatch:
            batch = _MessageBatch(requests)
            return batch.answered(combine(batch.codes, batch.values))

        def forward_requests(requests: pa.Table) -> ColumnBatch:
            batch = _MessageBatch(requests)
            order, routes, keys = batch.by_route()
            merged = KeyValueEntries(
                routes, keys, combine(batch.codes, batch.values)[order]
            )
            return self.messages(requests["relay"][0].as_py(), merged, hop + 1)

        def route_replies(requests: pa.Table, replies: pa.Table) -> ColumnBatch:
            batch = _MessageBatch(requests)
            return batch.answered(
                merge_replies(replies)[np.argsort(batch.by_route()[0])]
            )

        if hop == self._hops:
            return map_groups(messages, ["bucket"], aggregate_bucket, _REPLY_SCHEMA)
        relays_per_bucket = self._width ** (self._hops - hop)
        relay_id = col("bucket") * relays_per_bucket + pmod(
            xxhash64("sender"), lit(relays_per_bucket)
        )
        requests_df = checkpoint(messages.withColumn("relay", relay_id))
        replies_df = self.replies(
            map_groups(requests_df, ["relay"], forward_requests, MESSAGE_SCHEMA),
            combine,
            hop + 1,
        )
        return map_cogroups(
            requests_df,
            replies_df.withColumnRenamed("sender", "relay"),
            "relay",
            route_replies,
            _REPLY_SCHEMA,
        )


def merge_replies(replies: pa.Table) -> np.ndarray:
    """Concatenate a sender's replies in bucket order, giving one byte per entry."""
    return flatten_bytes(replies.sort_by("bucket")["values"])[0]


class _MessageBatch:
    """The entries of all messages to one bucket or relay, in an order that is deterministic across task retries."""

    def __init__(self, messages: pa.Table):
        self._messages = messages.sort_by("sender")
        self.values, self._offsets = flatten_bytes(self._messages["values"])
        self._routes, self._keys = (
            self._per_entry(name) for name in ("routes", "keys")
        )
        composite_keys = np.hstack([self._routes, self._keys])
        key_type = (
            pa.uint32()
            if composite_keys.shape[1] == 4
            else pa.binary(composite_keys.shape[1])
        )
        encoded = pa.Array.from_buffers(
            key_type, len(self.values), [None, pa.py_buffer(composite_keys)]
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()

    def by_route(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct codes sorted by routing hash, along with their routing hashes and keys."""
        first_indices = np.unique(self.codes, return_index=True)[1]
        routes = self._routes[first_indices].view(np.uint32).reshape(-1)
        order = np.argsort(routes, kind="stable")
        return order, routes[order], self._keys[first_indices[order]]

    def answered(self, totals_by_code: np.ndarray) -> ColumnBatch:
        routing_columns = {
            name: self._messages[name].combine_chunks() for name in ("sender", "bucket")
        }
        return {
            **routing_columns,
            "values": to_binary_array(
                totals_by_code.astype(np.uint8)[self.codes], self._offsets
            ),
        }

    def _per_entry(self, column: str) -> np.ndarray:
        data, _ = flatten_bytes(self._messages[column])
        return data.reshape(len(self.values), len(data) // len(self.values))
