"""Load a tokenizer file once on the driver and broadcast it to the executors."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from spinlog.llm.kernels.encoders import load_encoder

DEFAULT_FILE = "byte_bpe_50k.json"
LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
MAX_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast tokenizer. ``version`` hashes all that determines the token ids: file, library and its version."""

    library: str
    version: str
    model: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, filename: str = DEFAULT_FILE) -> Tokenizer:
        """Load a ``.json`` or ``.model`` file. Relative paths are resolved against ``$TOKENIZER_DIR``."""
        path = Path(os.environ.get("TOKENIZER_DIR", "")) / filename
        if path.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(LIBRARY_BY_EXTENSION)}: {path}"
            )
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"too large for a tokenizer: {path}")
        library = LIBRARY_BY_EXTENSION[path.suffix]
        model_bytes = path.read_bytes()
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + model_bytes
        ).hexdigest()
        return cls(library, digest, spark.sparkContext.broadcast(model_bytes))

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``eos_id`` to each text if given."""
        token_ids, offsets = load_encoder(self.library, self.model.value)(texts)
        if eos_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )
