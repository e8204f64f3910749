"""Line deduplication against a comparison of all pairs of texts, line by line."""

from __future__ import annotations

import random

from ordercast.llm import repeated_lines


def by_brute_force(texts: list[str]) -> list[str]:
    """Delete every run of equal lines, 50 words or more, that starts earlier in the order too."""
    split = [[(i, line) for i, line in enumerate(t.split("\n")) if line.split()] for t in texts]
    gone = [set() for _ in texts]
    for b, later in enumerate(split):
        for a, earlier in enumerate(split[:b + 1]):
            for x in range(len(earlier)):
                for y in range(x + 1 if a == b else 0, len(later)):
                    if x and y and earlier[x - 1][1] == later[y - 1][1]:
                        continue
                    n = 0
                    while x + n < len(earlier) and y + n < len(later) and earlier[x + n][1] == later[y + n][1]:
                        n += 1
                    if sum(len(line.split()) for _, line in later[y:y + n]) >= 50:
                        gone[b].update(range(later[y][0], later[y + n - 1][0] + 1))
    return ["\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone[b]) for b, t in enumerate(texts)]


def test_equals_a_comparison_of_all_pairs(spark):
    """Made-up texts from few lines of very different lengths, so that passages overlap in many ways."""
    draw = random.Random(6)
    lines = [" ".join(draw.choices("abcdefgh", k=draw.choice([1, 3, 8, 20, 30, 70]))) for _ in range(25)] + [""]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 12))) for _ in range(60)]
    for i in range(40):
        one, other = draw.sample(texts, 2)
        texts.append("\n".join(one.split("\n")[draw.randint(0, 4):] + other.split("\n")[:draw.randint(0, 9)]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(frame).collect()}
    expected = dict(enumerate(by_brute_force(texts)))
    assert sum(texts[i] != t for i, t in expected.items()) > 40
    assert got == expected
