"""Synthetic near-duplicate documents and a brute-force reference for clustering them."""

from __future__ import annotations

import random

from tests.llm.samples import (
    ASCII_LOWER,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def brute_force_clusters(rows, ngram, threshold):
    """Yield ``(doc_id, shingle count, cluster id, neighbor count)`` by comparing all row pairs."""
    shingles = []
    for _, text, *_ in rows:
        words = words_of((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - ngram + 1, bool(words)))
        shingles.append({tuple(words[i : i + ngram]) for i in starts})

    def is_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return (
            a != b
            and overlap
            and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
        )

    neighbors = [
        {b for b in range(len(rows)) if is_similar(a, b)} for a in range(len(rows))
    ]
    for start, row in enumerate(rows):
        visited, frontier = {start}, {start}
        while frontier := set().union(*(neighbors[a] for a in frontier)) - visited:
            visited |= frontier
        cluster_id = min(
            (rows[a][0] for a in visited if rows[a][0] is not None), default=None
        )
        yield row[0], len(shingles[start]), cluster_id, len(neighbors[start])


def make_near_duplicate_rows():
    """Return edge-case rows plus near duplicates above and below the similarity threshold."""
    base = generate_text("base", 120)
    passage = generate_text("passage", 90)
    long_text = generate_text("long", 2100)
    chain_words = words_of(generate_text("chain", 300))
    numbered_words = [f"w{n}" for n in range(24)]
    texts = [
        *[base, base, base.upper(), base.replace(" ", "\t ")],
        *(replace_random_words(base, n, n % 5) for n in range(150)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 200, 6)),
        *(f"{passage} {generate_text(n, n)}" for n in range(30)),
        *(
            replace_random_words(long_text, n, 10 * n)[: 13000 - 100 * n]
            for n in range(8)
        ),
        *(" ".join(numbered_words[:n]) for n in (19, 20, 23, 24)),
        *["one", "ONE", "one two three", "one two", "é", "É"],
    ]
    ids = random.Random(0).sample(range(200, 10**6), len(texts))
    return [
        *make_edge_case_rows(),
        *((doc_id, text, "en", "src", 0) for doc_id, text in zip([None, *ids], texts)),
    ]
