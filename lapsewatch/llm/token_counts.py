"""Count BPE tokens using vectorized, rank-ordered merges.

The distinct pre-tokens of a batch are concatenated into one array of symbol ids. In each round, a few array operations
merge the lowest-rank pair of every pre-token at once. A pre-token with no mergeable pair leaves the active set, and
its remaining symbols are its tokens. A document's token ids are never materialized.
"""

import json
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewatch.llm.agenda import merge_by_priority
from lapsewatch.llm.arrays import lookup_sorted, lengths_to_offsets, segment_sums
from lapsewatch.llm.batches import row_sizes, split_batches
from lapsewatch.llm.staging import corpus_strings, cache_per_worker
from lapsewatch.llm.vocabularies import (
    SentencePieceModel,
    byte_level_boundaries,
    is_plain_byte_level,
    read_vocabulary,
)
from lapsewatch.llm.words import PretokenCache, split_pretokens

# Each merge takes a round, so very long sequences (e.g. runs of one character) fall back to a priority queue.
MAX_ROUNDS = 512
_N_CODE_POINTS = 0x110000
_NO_RANK = (1 << 31) - 1
# A lone surrogate, which cannot occur in valid text.
_PAIR_SEPARATOR = "\ud800"


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right


class MergeTable:
    """Ranked BPE merges over symbol ids. Characters use their code point; longer symbols get ids above that range."""

    def __init__(self, ranks: Mapping[tuple[str, str], int]):
        self._rank_of = {
            _PAIR_SEPARATOR.join(pair): rank for pair, rank in ranks.items()
        }
        multichar_ids = {}

        def get_id(symbol: str) -> int:
            return (
                ord(symbol)
                if len(symbol) == 1
                else multichar_ids.setdefault(
                    symbol, _N_CODE_POINTS + len(multichar_ids)
                )
            )

        rows = [
            (get_id(left), get_id(right), get_id(left + right), rank)
            for (left, right), rank in ranks.items()
        ]
        left, right, self._merged, self._ranks = (
            np.array(sorted(rows), np.int64).reshape(-1, 4).T
        )
        self._keys = _pair_keys(left, right)
        self._seams = np.unique(
            [_pair_keys(ord(left[-1]), ord(right[0])) for left, right in ranks]
        )

    def count_symbols(self, pretokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        text = "".join(pretokens)
        symbols = _code_points(text)
        offsets = lengths_to_offsets([len(pretoken) for pretoken in pretokens])
        # Split between characters that no merge rule joins; the resulting sequences merge independently.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            lookup_sorted(
                self._seams, self._seams, _pair_keys(symbols[:-1], symbols[1:]), -1
            )
            < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        counts = np.diff(boundaries)
        is_short = counts <= MAX_ROUNDS
        counts[is_short] = self._merge_in_rounds(
            symbols[np.repeat(is_short, counts)], counts[is_short]
        )
        for index in np.flatnonzero(~is_short):
            sequence = text[boundaries[index] : boundaries[index + 1]]
            counts[index] = len(
                merge_by_priority(sequence, self._rank_of, _PAIR_SEPARATOR)
            )
        return segment_sums(counts, np.searchsorted(boundaries, offsets))

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's length after merging. ``ranks[i]`` is the rank of the pair starting at ``i``."""
        active = np.arange(len(lengths))
        ranks = np.empty_like(symbols)
        changed = np.arange(len(symbols))
        while len(active):
            offsets = lengths_to_offsets(lengths[active])
            pairs = _pair_keys(symbols[changed], symbols.take(changed + 1, mode="clip"))
            ranks[changed] = lookup_sorted(self._keys, self._ranks, pairs, _NO_RANK)
            ranks[offsets[1:] - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[merge_idx] = lookup_sorted(
                self._keys,
                self._merged,
                _pair_keys(symbols[merge_idx], symbols[merge_idx + 1]),
                -1,
            )

            keep_mask = np.repeat(can_merge, lengths[active])
            keep_mask[merge_idx + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            lengths[active] -= 1
            merge_idx = (
                merge_idx
                - offsets[:-1][can_merge]
                + lengths_to_offsets(lengths[active])[:-1]
            )
            changed = np.concatenate([merge_idx - 1, merge_idx])
        return lengths


class _SentencePieceRules:
    """SentencePiece rules: two symbols merge if their concatenation is a vocabulary piece, ranked by its score."""

    def __init__(self, vocab_bytes: bytes):
        self._model = model = SentencePieceModel(vocab_bytes)
        self.normalize = model.normalize
        self.may_cut = model.may_cut
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(model.scores.values()), reverse=True)
            )
        }
        splits = (
            (piece[:index], piece[index:])
            for piece in model.ids
            for index in range(1, len(piece))
        )
        pairs = [
            (left, right)
            for left, right in splits
            if left in model.ids and right in model.ids
        ]
        self._table = MergeTable(
            {
                (left, right): rank_by_score[model.scores[left + right]]
                for left, right in pairs
            }
        )
        self._is_unknown = np.ones(_N_CODE_POINTS, bool)
        self._is_unknown[[ord(piece) for piece in model.ids if len(piece) == 1]] = False

    def count(self, pretokens: list[str]) -> list[int]:
        """Count tokens per pre-token. Unknown characters count once per byte with byte fallback, else once per run."""
        code_points = _code_points("".join(pretokens))
        offsets = lengths_to_offsets([len(pretoken) for pretoken in pretokens])
        is_unknown = self._is_unknown[code_points]
        if self._model.byte_ids:
            adjustment = segment_sums(
                is_unknown
                * np.searchsorted([0x80, 0x800, 0x10000], code_points, "right"),
                offsets,
            )
        else:
            continues_unknown_run = is_unknown & np.roll(is_unknown, 1)
            continues_unknown_run[offsets[:-1]] = False
            adjustment = -segment_sums(continues_unknown_run, offsets)
        return (self._table.count_symbols(pretokens) + adjustment).tolist()


class _ByteLevelRules:
    """Byte-level BPE rules: merges are ranked by list order, and each special token counts as one token."""

    def __init__(self, vocab_bytes: bytes):
        self.may_cut = byte_level_boundaries(vocab_bytes)
        spec = json.loads(vocab_bytes)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._table = MergeTable({tuple(pair): rank for rank, pair in enumerate(pairs)})
        self._split = Tokenizer.from_buffer(vocab_bytes).pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged; byte-level vocabularies need no normalization."""
        return texts

    def count(self, chunks: list[str]) -> list[int]:
        """Count tokens per chunk, splitting each one further with the vocabulary's pre-tokenizer."""
        chunk_segments = [self._specials.split(chunk) for chunk in chunks]
        pretokens = [
            [word for segment in segments for word, _ in self._split(segment)]
            for segments in chunk_segments
        ]
        counts = self._table.count_symbols(
            [word for words in pretokens for word in words]
        )
        n_special_tokens = np.array([len(segments) - 1 for segments in chunk_segments])
        return (
            segment_sums(
                counts, lengths_to_offsets([len(words) for words in pretokens])
            )
            + n_special_tokens
        ).tolist()


class TokenCounter:
    """Counts tokens in batches of texts."""

    def __init__(self, vocab_bytes: bytes, byte_level: bool):
        self._rules = (
            _ByteLevelRules(vocab_bytes)
            if byte_level
            else _SentencePieceRules(vocab_bytes)
        )
        self._memo = PretokenCache(self._rules.count)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pretokens = split_pretokens(self._rules.normalize(texts), self._rules.may_cut)
        return segment_sums(
            np.array(self._memo(pretokens.distinct), np.int64)[pretokens.codes],
            pretokens.offsets,
        )


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each full text, excluding BOS/EOS tokens.

    The vocabulary is a SentencePiece BPE ``.model`` or a byte-level BPE ``.json``, and the counts match the
    corresponding library. Each input row produces one row, even if its id is null or duplicated. Null text is treated
    as empty and has no tokens. Extra columns are ignored, empty input returns no rows, and no shuffle is needed.
    """
    vocab_bytes = read_vocabulary(vocabulary_path)
    byte_level = vocabulary_path.endswith(".json")
    if byte_level and not is_plain_byte_level(vocab_bytes):
        raise ValueError(f"{vocabulary_path} is not a plain byte-level BPE vocabulary")
    get_counter = cache_per_worker(
        docs.sparkSession, TokenCounter, vocab_bytes, byte_level
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            n_bytes = row_sizes(batch["text"]).astype(np.int64)
            n_tokens = get_counter().count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    counts = corpus_strings(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
