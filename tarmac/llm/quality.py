"""Quality rules kept as a ledger of failure bits.

Every document is measured once and every rule judged once. The ledger stores the
measurements and one bit per failed rule, so that a policy (a named, versioned set of
rules) is a bit mask: applying another policy, or counting what a rule alone rejects,
reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import SMALL_SLICE_BYTES, Words, bounded, covered, per_text, plain, split_words, window_hashes, windows_within

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_letter_words",
)

# Name of a rule and when a document fails it. The position is the rule's bit: append only.
RULES = (
    ("too_short", "n_words < 50"),
    ("repetitive", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("shouting", "2 * n_upper_words > n_words"),
    ("few_letters", "10 * n_letter_words < 7 * n_words"),
)

POLICIES = {
    "base": ("too_short", "repetitive"),
    "v1": ("too_short", "repetitive", "symbols", "repeated_lines"),
    "v2": ("too_short", "repetitive", "symbols", "repeated_lines", "word_length", "shouting", "few_letters"),
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def policy_mask(policy: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier line of the text."""
    lists = pc.split_pattern(texts, "\n")
    of = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
    lines = lists.flatten()
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    of = of[full.to_numpy(zero_copy_only=False)]
    coded = lines.filter(full).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.unique(of * (len(coded.dictionary) + 1) + codes) // (len(coded.dictionary) + 1)
    n = np.bincount(of, minlength=len(texts))
    return n, n - np.bincount(first, minlength=len(texts))


def _repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """Words inside a window of n words that its text holds at least twice."""
    at = windows_within(words.starts, n)
    of = np.searchsorted(words.starts, at, "right").astype(np.uint64)
    keys = window_hashes(words.hashes(), n)[at] + of * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return per_text(covered(len(words.codes), at[twice], at[twice] + n), words.starts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, most=SMALL_SLICE_BYTES):
        texts = plain(batch.column("text"))
        words = split_words(texts)
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        # The buffer may hold more texts than this slice of the batch.
        raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, np.uint8)
        symbols = np.flatnonzero(_SYMBOL[raw]) + ends[0]
        lengths = pc.utf8_length(words.vocab).to_numpy(zero_copy_only=False)
        upper = pc.utf8_is_upper(words.vocab).to_numpy(zero_copy_only=False)
        letters = pc.match_substring_regex(words.vocab, r"\p{L}").to_numpy(zero_copy_only=False)
        n_lines, n_dup = _repeated_lines(texts)
        values = {
            "n_words": words.counts,
            "word_chars": per_text(lengths[words.codes], words.starts),
            "n_symbols": np.diff(np.searchsorted(symbols, ends)),
            "n_lines": n_lines,
            "n_dup_lines": n_dup,
            "n_repeat_words": _repeated_words(words),
            "n_upper_words": per_text((upper & (lengths > 1))[words.codes], words.starts),
            "n_letter_words": per_text(letters[words.codes], words.starts),
        }
        kept = [c for c in batch.schema.names if c not in values]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), *(pa.array(values[m], pa.int64()) for m in MEASURES)], [*kept, *MEASURES]
        )


def quality_ledger(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the measurements and ``failed_rules``.

    Bit i of ``failed_rules`` is set when the document fails the i-th of ``RULES``. A null or
    empty text has no words and fails ``too_short``. Repeated rows stay, each judged for
    itself. With ``keep_text`` all columns of ``docs`` stay, except for one named like a
    measurement, which is replaced.
    """
    columns = [c for c in docs.columns if c not in (*MEASURES, "failed_rules")] if keep_text else ["doc_id", "text"]
    docs = docs.select(*columns)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{m} bigint" for m in MEASURES)])
    bits = " + ".join(f"IF({fails}, {1 << i}L, 0L)" for i, (_, fails) in enumerate(RULES))
    ledger = docs.mapInArrow(_measure, schema).withColumn("failed_rules", F.expr(bits))
    return ledger if keep_text else ledger.drop("text")


def passes(policy: str):
    """Whether a ledger row passes all rules of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def sole_rule(policy: str):
    """The rule of the policy that alone rejects a ledger row; null where none or several do."""
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)))
    return F.coalesce(*(F.when(failed == 1 << i, F.lit(name)) for i, (name, _) in enumerate(RULES)))


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    ``only_rejected`` is what the policy would keep more without the rule. One aggregate
    over the stored bits answers for all rules; an empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    bits = [(name, 1 << i) for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    sums = ledger.agg(
        *(F.expr(f"count_if(failed_rules & {b} != 0)").alias(f"f_{n}") for n, b in bits),
        *(F.expr(f"count_if(failed_rules & {mask} = {b})").alias(f"o_{n}") for n, b in bits),
    )
    rows = ", ".join(f"'{n}', f_{n}, o_{n}" for n, _ in bits)
    return sums.selectExpr(f"stack({len(bits)}, {rows}) AS (rule, failed, only_rejected)")
