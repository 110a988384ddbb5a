"""Lower-casing word-piece tokenization with a supplied vocabulary.

The normaliser drops NUL, U+FFFD and control/format characters (tab, CR and
LF become spaces), lower-cases, strips combining marks after decomposition
and spaces out CJK ideographs; the pre-tokeniser splits on white space and
around every punctuation character; word-piece takes the longest vocabulary
match from the left, continuation pieces prefixed ``##``, and maps a word
with any unmatched position, or longer than 100 characters, to ``[UNK]``.
The tokenizer is built once per Python worker from the vocabulary shipped
with the function.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from hazardlens.functions.pieces import in_pieces

MAX_LENGTH = 512
MAX_WORD_CHARS = 100
MAX_VOCAB = 1_000_000
SPECIALS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")

TOKENS_TYPE = T.StructType([
    T.StructField("input_ids", T.ArrayType(T.IntegerType())),
    T.StructField("attention_mask", T.ArrayType(T.IntegerType())),
    T.StructField("full_length", T.IntegerType()),
])
ARROW_TOKENS = pa.struct([
    ("input_ids", pa.list_(pa.int32())), ("attention_mask", pa.list_(pa.int32())), ("full_length", pa.int32())])

_BUILT: dict[str, object] = {}


def load_vocab(token_vocab: DataFrame) -> dict[str, int]:
    """The vocabulary as a dict, behind a size check; it must hold the special tokens."""
    rows = token_vocab.select("token", "token_id").limit(MAX_VOCAB + 1).collect()
    if len(rows) > MAX_VOCAB:
        raise ValueError(f"vocabulary larger than {MAX_VOCAB} tokens")
    vocab = {r.token: int(r.token_id) for r in rows}
    missing = [s for s in SPECIALS if s not in vocab]
    if missing:
        raise ValueError(f"vocabulary lacks special tokens {missing}")
    return vocab


def build_tokenizer(vocab: dict[str, int], max_length: int | None = MAX_LENGTH):
    from tokenizers import Tokenizer, normalizers, pre_tokenizers, processors
    from tokenizers.models import WordPiece

    tok = Tokenizer(WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=MAX_WORD_CHARS))
    tok.normalizer = normalizers.BertNormalizer(clean_text=True, handle_chinese_chars=True,
                                                strip_accents=True, lowercase=True)
    tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tok.post_processor = processors.BertProcessing(("[SEP]", vocab["[SEP]"]), ("[CLS]", vocab["[CLS]"]))
    if max_length:
        tok.enable_truncation(max_length=max_length)
    return tok


def _cached(vocab: dict[str, int], key: str, max_length: int | None):
    name = f"{key}:{max_length}"
    tok = _BUILT.get(name)
    if tok is None:
        tok = _BUILT[name] = build_tokenizer(vocab, max_length)
    return tok


def tokenize_column(text: Column, vocab: dict[str, int], max_length: int = MAX_LENGTH) -> Column:
    """Struct (input_ids, attention_mask, full_length) per text.

    ``input_ids`` is cut to ``max_length`` with ``[SEP]`` last;
    ``full_length`` counts the ids of the untruncated encoding.  Marked as
    non-deterministic, since Spark would otherwise encode the texts once more
    for a filter on the result.
    """
    key = hashlib.sha1(repr(sorted(vocab.items())).encode()).hexdigest()

    @arrow_udf(TOKENS_TYPE)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        full = _cached(vocab, key, None)
        sep, cls = vocab["[SEP]"], vocab["[CLS]"]
        for texts in in_pieces(batches):
            encodings = full.encode_batch([t or "" for t in texts])
            ids, masks, lengths = [], [], []
            for enc in encodings:
                seq = enc.ids
                lengths.append(len(seq))
                if len(seq) > max_length:
                    seq = [cls] + seq[1:max_length - 1] + [sep]
                ids.append(seq)
                masks.append([1] * len(seq))
            parts = [pa.array(part, field.type) for part, field in zip((ids, masks, lengths), ARROW_TOKENS)]
            yield pa.StructArray.from_arrays(parts, fields=list(ARROW_TOKENS))

    return encode.asNondeterministic()(text)
