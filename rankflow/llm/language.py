"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a language.  A word speaks for a language through its character
n-grams (those at its edges are its affixes) and through itself, as an entry of
a learned lexicon; learned transitions say how readily neighbours differ.
Forward-backward gives the probability of each language at each word, over the
whole text.  A document has the language that most of its words have.

The model is small and fitted from a bounded sample of labelled documents.
Prediction works on blocks of texts in array operations.  Long texts are cut
into segments whose transfer matrices are chained, which is exact and keeps the
number of steps independent of a text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.wordhash import WordBlock, blocks, word_block
from rankflow.operators.topk import top_k_per_group

UNKNOWN = "und"
SLOTS = 1 << 17
SEGMENT = 256
BLOCK_BYTES = 2 << 20
#: Rows handled at once, which bounds the memory beside the batch itself.
ROWS_AT_ONCE = 1000


def _features(words: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of 2-, 3- and 4-grams per byte position, edges included, and of each whole word."""
    data = np.concatenate(([32], words.data, [32, 32, 32])).astype(np.uint32)
    n, grams = len(words.data), []
    value = data[: n + 1] << 8 | data[1 : n + 2]
    for size in (2, 3, 4):
        if size > 2:
            value = value << 8 | data[size - 1 : size + n]
        grams.append(((value * np.uint32(2654435761 + 2 * size)) >> np.uint32(15)).astype(np.int32))
    return np.stack(grams, 1), (words.hashes() >> np.uint64(47)).astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: WordBlock) -> np.ndarray:
        """How much each word speaks for each language, as positive factors."""
        out = np.zeros((len(words.starts), len(self.languages)), np.float32)
        step = 1 << 19
        cuts = np.searchsorted(words.starts, np.arange(0, len(words.data) + step, step))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            first = words.starts[a]
            part = WordBlock(words.data[first : words.ends[b - 1]], words.starts[a:b] - first, words.ends[a:b] - first, words.text_of[a:b], 0)
            grams, whole = _features(part)
            per_byte = self.grams[grams[:, 0]] + self.grams[grams[:, 1]] + self.grams[grams[:, 2]]
            lengths = (part.ends - part.starts + 1)[:, None]
            out[a:b] = np.add.reduceat(per_byte, part.starts) / lengths + self.lexicon[whole]
        return np.exp(out - out.max(1, keepdims=True, initial=-np.inf)) + np.float32(1e-6)

    def word_languages(self, words: WordBlock) -> np.ndarray:
        """The probability of each language at each word."""
        return marginals(self.word_scores(words), np.exp(self.transitions).astype(np.float32), words.counts())[0]


def _forward(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Normalized forward messages of all texts at once; ``counts`` are their numbers of words."""
    size = scores.shape[1]
    per_text = -(-counts // SEGMENT)
    text = np.repeat(np.arange(len(counts)), per_text)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = np.repeat(np.cumsum(counts) - counts, per_text) + rank * SEGMENT
    lengths = np.minimum(np.repeat(counts, per_text) - rank * SEGMENT, SEGMENT)
    entry = np.full((len(text), size), 1 / size, np.float32)

    inner = np.flatnonzero(rank + 1 < per_text[text])
    if len(inner):
        transfer = np.broadcast_to(np.eye(size, dtype=np.float32), (len(inner), size, size))
        for t in range(SEGMENT):
            transfer = (transfer @ moves) * scores[starts[inner] + t][:, None, :]
            transfer /= transfer.max((1, 2), keepdims=True)
        by_rank = np.argsort(rank[inner], kind="stable")
        for part in np.split(by_rank, np.flatnonzero(np.diff(rank[inner][by_rank])) + 1):
            passed = np.einsum("si,sij->sj", entry[inner[part]], transfer[part])
            entry[inner[part] + 1] = passed / passed.sum(1, keepdims=True)

    order = np.argsort(-lengths, kind="stable")
    starts, message, out = starts[order], entry[order], np.empty_like(scores)
    active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
    for t, n in enumerate(active.tolist()):
        at = starts[:n] + t
        message = (message[:n] @ moves) * scores[at]
        message /= message.sum(1, keepdims=True)
        out[at] = message
    return out


def marginals(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language probabilities per word, with the forward and the backward messages they come from."""
    ahead = _forward(scores, moves, counts)
    behind = _forward(scores[::-1], np.ascontiguousarray(moves.T), counts[::-1])[::-1]
    both = ahead * behind / scores
    return both / both.sum(1, keepdims=True), ahead, behind


def fit(passages: list[tuple[str, str]], steps: int = 25, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Fit the model to ``(language, passage)`` pairs by gradient steps on the likelihood of word languages.

    Passages are strung together in random order, so that languages change
    within the training text as they do in code-switched text.
    """
    languages = sorted({lang for lang, _ in passages})
    if not passages:
        return LanguageModel(languages, *(np.zeros((SLOTS, 0), np.float32) for _ in range(2)), np.zeros((0, 0)))
    order = np.random.default_rng(seed).permutation(len(passages))
    words = word_block([passages[i][1].lower().encode() for i in order])
    size, n = len(languages), len(words.starts)
    label = np.array([languages.index(passages[i][0]) for i in order], np.int64)[words.text_of]
    truth = np.eye(size, dtype=np.float32)[label]
    # Each text of the training material has four passages.
    counts = np.bincount(words.text_of // 4, minlength=-(-len(passages) // 4))
    inside = np.concatenate(([False], np.diff(words.text_of // 4) == 0))
    grams, whole = _features(words)
    owner = np.repeat(np.arange(n), np.append(words.starts[1:], len(grams)) - words.starts)
    share = 1 / (words.ends - words.starts + 1)
    model = LanguageModel(languages, *(np.zeros((SLOTS, size), np.float32) for _ in range(2)), np.zeros((size, size)))
    seen = {name: np.full_like(getattr(model, name), 1e-6) for name in ("grams", "lexicon", "transitions")}
    for _ in range(steps):
        scores = model.word_scores(words)
        moves = np.exp(model.transitions).astype(np.float32)
        guess, ahead, behind = marginals(scores, moves, counts)
        wrong = truth - guess
        per_byte = (wrong * share[:, None])[owner]
        pairs = ahead[:-1, :, None] * moves * behind[1:, None, :]
        pairs = (pairs / pairs.sum((1, 2), keepdims=True))[inside[1:]]
        true_pairs = np.zeros((size, size))
        np.add.at(true_pairs, (label[:-1][inside[1:]], label[1:][inside[1:]]), 1)
        slots = grams[words.starts[0] :]
        gradient = {
            "grams": np.stack([sum(np.bincount(slots[:, g], per_byte[:, i], SLOTS) for g in range(3)) for i in range(size)], 1),
            "lexicon": np.stack([np.bincount(whole, wrong[:, i], SLOTS) for i in range(size)], 1) / 4,
            "transitions": true_pairs - pairs.sum(0),
        }
        for name, g in gradient.items():
            seen[name] += g * g
            setattr(model, name, (getattr(model, name) + rate * g / np.sqrt(seen[name])).astype(np.float32))
    return model


def learned(
    labelled: DataFrame, docs_per_language: int = 200, passages_per_doc: int = 5, passage_words: int = 40,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """A model fitted to a sample of ``labelled``: so many documents a language, so many passages a document.

    Documents are sampled by a hash of their id, and passages lie evenly over
    the whole text.  Rows without id, label or text are left out.
    """
    ids = labelled.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    sample = top_k_per_group(ids, ["lang"], [F.xxhash64("id"), F.col("id")], docs_per_language, key="id").select(F.col("id").alias("_id")).distinct()
    texts = labelled.join(F.broadcast(sample), F.col(id_col) == F.col("_id"), "left_semi").select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def cut(batches):
        for pdf in batches:
            out = []
            for lang, text in zip(pdf["lang"], pdf["text"]):
                words = (text or "").split()
                for at in np.unique(np.linspace(0, max(0, len(words) - passage_words), passages_per_doc, dtype=int)):
                    out.append((lang, " ".join(words[at : at + passage_words])))
            yield pdf.__class__(out, columns=["lang", "passage"])

    rows = texts.where("lang IS NOT NULL").mapInPandas(cut, "lang STRING, passage STRING").where(F.length("passage") > 0).collect()
    return fit(sorted((r["lang"], r["passage"]) for r in rows))


def identified(docs: DataFrame, model: LanguageModel, columns: list[str], text_col: str = "text", word_runs: bool = False) -> DataFrame:
    """``columns`` of every row with ``lang_pred`` and ``score``, the share of its words in that language.

    ``lang_pred`` is ``und`` with score 0 for a null text, one without a letter,
    and for every text if the model knows no language.  With ``word_runs``,
    ``runs`` lists the stretches of words of one language as (lang, first word,
    number of words).
    """
    kept = [F.col(f"`{c}`") for c in columns]
    # A text that is kept anyway goes to Python once only.
    at = columns.index(text_col) if text_col in columns else len(columns)
    rows = docs.select(*kept, *[F.col(f"`{text_col}`").alias("_text")] * (at == len(columns)))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    runs_type = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("n", pa.int64())]))

    def runs(model, best, text_of, counts):
        change = np.flatnonzero(np.concatenate(([True], (np.diff(best) != 0) | (np.diff(text_of) != 0)))) if len(best) else []
        out, first = [[] for _ in counts], np.cumsum(counts) - counts
        for a, b in zip(change, [*change[1:], len(best)]):
            out[text_of[a]].append({"lang": model.languages[best[a]], "start": int(a - first[text_of[a]]), "n": int(b - a)})
        return out

    def run(batches):
        model = shared.value
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts = [t or "" for t in batch.column(at).to_pylist()]
            lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
            names, scores, stretches = [], [], []
            for a, b in blocks(texts, BLOCK_BYTES):
                words = word_block([t.lower().encode() for t in texts[a:b]])
                counts, known = words.counts(), len(model.languages)
                if not known or not len(words.starts):
                    best, share = np.zeros(b - a, int), np.zeros(b - a)
                    stretches += [[] for _ in range(a, b)]
                else:
                    at_word = model.word_languages(words)
                    total = np.stack([np.bincount(words.text_of, at_word[:, i], b - a) for i in range(known)], 1)
                    best = total.argmax(1)
                    share = total.max(1) / np.maximum(counts, 1)
                    if word_runs:
                        stretches += runs(model, at_word.argmax(1), words.text_of, counts)
                ok = lettered[a:b] & (known > 0)
                names += [model.languages[i] if k else UNKNOWN for i, k in zip(best.tolist(), ok.tolist())]
                scores.append(np.where(ok, np.clip(share, 0, 1), 0.0))
            out = [*batch.columns[: len(columns)], pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
            extra = [pa.array(stretches, runs_type)] if word_runs else []
            yield pa.RecordBatch.from_arrays(out + extra, names=[*columns, "lang_pred", "score", *["runs"] * word_runs])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[: len(columns)])
    runs_field = ", runs ARRAY<STRUCT<lang: STRING, start: BIGINT, n: BIGINT>>" if word_runs else ""
    return rows.mapInArrow(run, f"{fields}, lang_pred STRING, score DOUBLE{runs_field}")


def held_out(id_col: Column) -> Column:
    """A fixed quarter of the ids, kept from training."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))


def language_report(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learned(docs.where(~held_out(F.col("doc_id"))))
    return identified(docs, model, ["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
