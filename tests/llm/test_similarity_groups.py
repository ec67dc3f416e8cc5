"""Groups of similar documents equal those of a comparison of all pairs."""

import random

from fleetpulse.llm.jaccard import similar_documents


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(texts):
    sets, least = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_small_and_large_groups_with_a_common_passage(spark):
    """Made-up words: groups of 2 to 25 near copies, and one passage that half the texts share."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, texts = words(60), {0: None, 1: "", 2: "one two"}
    for copies in (1, 1, 1, 2, 3, 8, 9, 25):
        base = words(90)
        for _ in range(copies):
            own = list(base)
            for place in rng.sample(range(90), rng.randrange(4)):
                own[place] = words(1)[0]
            texts[len(texts)] = " ".join(own + passage * (rng.random() < 0.5))
    found = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(texts)
