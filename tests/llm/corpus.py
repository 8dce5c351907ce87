"""Small test corpora. All texts are synthetic, and some are deliberately garbled."""

import itertools
import random
import re
from fractions import Fraction

import tiktoken

from cellargrade.llm.pieces import SPLIT_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï\u00a0cödé \u2028 \u0085 😀 \x00 İ ß",
    "x" * 5000,
    "ha " * 400,
    "\n\n\n",
]
# Syllables of three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi tu ren sa",
    "bb": "zhe ür ost py vä gh",
    "cc": "qu ix ed wo yb cef",
}


def generate_text(lang, seed, n_words=150):
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def prose(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def split_on_whitespace(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def shingles(text, n):
    words = split_on_whitespace(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold):
    pairs = itertools.combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def find_near_duplicate_groups(rows):
    """Map each id to its group's minimum id, comparing (id, text) rows pairwise. Ids may repeat."""
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for pair in find_similar_pairs(
        {n: shingles(text, 5) for n, (_, text) in enumerate(rows)}, 0.8
    ):
        low, high = sorted(group_ids[rows[n][0]] for n in pair)
        group_ids = {
            doc_id: low if group_id == high else group_id
            for doc_id, group_id in group_ids.items()
        }
    return group_ids


def make_tokenizer(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assign_ids(texts, seed=0):
    """Key the texts by unique random ids, some negative and some beyond 32 bits."""
    ids = random.Random(seed).sample(range(-len(texts), 2 * len(texts) + 1), len(texts))
    return {
        base_id * (2**33 + 1): text for base_id, text in zip(ids, texts, strict=True)
    }


def make_documents(spark, texts, n_partitions=3):
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return df.repartition(n_partitions)


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
