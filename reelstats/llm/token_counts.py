"""Count tokens exactly as a tokenizer library does, without encoding every text.

A run of white space with the word after it is a unit that byte-level BPE never
merges with its neighbours, so a text's token count is the sum over its units.
Lengths of frequent units come from a table built from the tokenizer's own
vocabulary and broadcast once (it has no more entries than the vocabulary);
other units are encoded by the library and remembered in the worker. Nothing is
shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from reelstats.llm.expressions import text_bytes

# Unicode's white space, as the tokenizer's split pattern understands it.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")

# Units a worker remembers before it starts afresh: about 250 MB.
REMEMBERED_UNITS = 1_500_000
ROWS_AT_ONCE = 256

# Marks a unit next to more white space than one space or line break.
UNEVEN = 1 << 50


class TokenCounter:
    """Counts tokens from known unit lengths; encodes unknown units in batches.

    A unit is keyed by its text without the one space before it; a unit after a
    line break keeps the break. Texts with other white space are split by
    ``UNITS`` instead.
    """

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.starts = unit_starts(self.tokenizer)
        self.frequent = frequent
        self.known = dict(frequent)

    def counts(self, texts: list[str]) -> list[int]:
        split = [("\n" + text).replace("\n", " \n").split(" ")[1:] for text in texts]
        if len(self.known) > REMEMBERED_UNITS:
            self.known = dict(self.frequent)
        self.known.update(unit_lengths(self.tokenizer, self.starts, set().union(*split).difference(self.known)))
        look_up = self.known.__getitem__
        totals = [sum(map(look_up, units)) - 1 for units in split]
        return [self._count_uneven(text) if n >= UNEVEN - 1 else n for text, n in zip(texts, totals, strict=True)]

    def _count_uneven(self, text: str) -> int:
        encoded = self.tokenizer.encode_batch_fast(UNITS.findall(text), add_special_tokens=False)
        return sum(map(len, encoded))


def unit_lengths(tokenizer: Tokenizer, starts_unit: np.ndarray, units: Iterable[str]) -> dict[str, int]:
    """Token counts of units as ``TokenCounter`` keys them."""
    lengths, even = {}, []
    for unit in units:
        word = unit.removeprefix("\n")
        if word.split() == [word]:
            even.append(unit)
        else:
            lengths[unit] = UNEVEN
    texts = [unit if unit[0] == "\n" else " " + unit for unit in even]
    # Encoded in one go, a unit starts at each token that starts with white space.
    ids = np.array(tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids, dtype=np.int64)
    starts = np.flatnonzero(starts_unit[ids])
    lengths.update(zip(even, np.diff(starts, append=len(ids)).tolist(), strict=True))
    return lengths


def unit_starts(tokenizer: Tokenizer) -> np.ndarray:
    """For each token id, whether the token starts with a space or a line break."""
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return np.array([token[:1] in ("\u0120", "\u010a") for token in tokens])


# The counters of this worker, by tokenizer definition; kept from task to task.
_counters: dict[str, TokenCounter] = {}


def frequent_units(definition: str) -> dict[str, int]:
    """Lengths of the units that are vocabulary entries, after a space or a line break."""
    tokenizer = Tokenizer.from_str(definition)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    words = {t for t in texts if "\ufffd" not in t and t.split() == [t.removeprefix(" ")]}
    return unit_lengths(tokenizer, unit_starts(tokenizer), sorted(w[1:] if w[0] == " " else "\n" + w for w in words))


def _check_splits_at_spaces(definition: str) -> None:
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    if parts.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("only byte-level BPE without a normalizer or added prefix space splits into independent units")


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Replace ``text`` by ``n_bytes`` (UTF-8) and its token count.

    The count is that of the tokenizer file's library without added special
    tokens; special strings inside a text count as the library's default has it.
    Null and empty texts have no tokens. Columns with the names of the results
    are replaced. The file is read where this function is called and need not
    exist on the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _check_splits_at_spaces(definition)
    shared = df.sparkSession.sparkContext.broadcast((definition, frequent_units(definition)))
    others = [c for c in df.columns if c not in (text, "n_bytes", name)]
    sized = df.select(*others, text_bytes(F.col(text)).alias("n_bytes"), F.coalesce(F.col(text), F.lit("")).alias(name))
    schema = StructType(sized.schema.fields[:-1]).add(name, LongType())

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        if definition not in _counters:
            _counters[definition] = TokenCounter(definition, frequent)
        counter = _counters[definition]
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            slices = (texts.slice(start, ROWS_AT_ONCE).to_pylist() for start in range(0, len(texts), ROWS_AT_ONCE))
            counts = [n for part in slices for n in counter.counts(part)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*others, "n_bytes", name])

    return sized.mapInArrow(counted, schema)
