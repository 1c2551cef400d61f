"""Byte-pair encoding (BPE) and decoding of full documents with a pretrained vocabulary."""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwatch.llm.corpus import text_bytes
from floorwatch.llm.kernels.arrays import split_batches, unpack_bytes
from floorwatch.llm.kernels.backtracking import (
    BYTE_TO_SYMBOL,
    Encoder,
    is_valid_token_pair,
    decode_ids,
    mark_word_end,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup tables. Their size depends on the tokenizer file, not the corpus."""

    version: str
    encoding: dict
    decoding: dict


def load_vocabulary(
    filename: str = DEFAULT_TOKENIZER, directory: str | None = None
) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format, by default from `$TOKENIZER_DIR`.

    The `tokenizers` library is used only for normalization and pre-tokenization. The version
    combines the file stem with a prefix of the file's SHA-256 hash.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    content = path.read_bytes()
    config = json.loads(content)
    model = config["model"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in UNSUPPORTED_OPTIONS
    ):
        raise ValueError(f"{path} is not a plain BPE model")
    if not set(BYTE_TO_SYMBOL) <= model["vocab"].keys():
        raise ValueError(f"{path} does not have a token for every byte")
    version = f"{path.stem}@{sha256(content).hexdigest()[:12]}"
    return Vocabulary(
        version, _build_encoding_tables(config), _build_decoding_table(config)
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text`, returning the `keep` columns and `token_ids`.

    The ids match the `tokenizers` library's output without added special tokens; special tokens
    that appear in the text get their own ids. With `verify`, a `decoded` column holds the
    round-tripped text. Null text is treated as empty and has no tokens, duplicate rows are
    preserved, and other columns are ignored. No shuffle is required.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.encoding, vocabulary.decoding)
    )
    keep = [name for name in keep if name not in ("token_ids", "decoded")]

    def encode_partition(batches):
        encoding, decoding = broadcast_tables.value
        encoder = Encoder(**encoding)
        for batch in split_batches(batches, "token_ids"):
            ids = encoder.encode(batch["token_ids"])
            result = batch.set_column(len(keep), "token_ids", ids)
            yield (
                result.append_column("decoded", decode_ids(ids, **decoding))
                if verify
                else result
            )

    added_fields = "token_ids array<int>" + (", decoded binary" if verify else "")
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(added_fields)])
    text_df = docs.select(*keep, text_bytes().alias("token_ids"))
    encoded_df = text_df.mapInArrow(encode_partition, schema)
    return _with_decoded_text(encoded_df) if verify else encoded_df


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, returning `doc_id` and `decoded`.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    broadcast_table = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.decoding
    )

    def decode_partition(batches):
        for batch in batches:
            yield batch.set_column(
                1, "decoded", decode_ids(batch["token_ids"], **broadcast_table.value)
            )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return _with_decoded_text(
        ids_df.mapInArrow(decode_partition, "doc_id long, decoded binary")
    )


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


def _build_encoding_tables(config: dict) -> dict:
    """Build lookup tables of the reachable merges and the token strings they produce."""
    model = config["model"]
    token_to_id = model["vocab"]
    suffix = model["end_of_word_suffix"]
    id_to_token = {token_to_id[symbol]: symbol for symbol in BYTE_TO_SYMBOL}
    if suffix:
        id_to_token |= {
            token_to_id[symbol + suffix]: mark_word_end(symbol)
            for symbol in BYTE_TO_SYMBOL
        }
    ranks = {}
    merge_by_id = {}
    defined_ids = set(id_to_token)
    for rank, merge in enumerate(model["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        left_id = token_to_id[left]
        right_id = token_to_id[right]
        merged_id = token_to_id[left + right]
        if left_id not in defined_ids or right_id not in defined_ids:
            raise ValueError(
                f"the merge of {left!r} and {right!r} precedes those of its parts"
            )
        defined_ids.add(merged_id)
        if (
            left_id in id_to_token
            and right_id in id_to_token
            and is_valid_token_pair(left_id, right_id, ranks, merge_by_id)
        ):
            ranks[left_id, right_id] = rank
            merge_by_id[merged_id] = (rank, left_id, right_id)
            id_to_token[merged_id] = id_to_token[left_id] + id_to_token[right_id]
    pre_tokenizer_json = json.dumps(
        config | {"model": model | {"vocab": {}, "merges": []}}
    )
    return {
        "spellings": id_to_token,
        "ranks": ranks,
        "origins": merge_by_id,
        "settings": pre_tokenizer_json,
    }


def _build_decoding_table(config: dict) -> dict:
    """Build a token byte buffer and its offsets. Without a decoder, tokens are space-separated."""
    decoder = config["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the {decoder['type']} decoder is not supported")
    id_to_bytes = {
        token_id: bytes(map(BYTE_TO_SYMBOL.index, token)) if decoder else token.encode()
        for token, token_id in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    data, offsets = unpack_bytes(
        pa.array([id_to_bytes[token_id] for token_id in range(len(id_to_bytes))])
    )
    return {"data": data, "offsets": offsets, "separator": b"" if decoder else b" "}
