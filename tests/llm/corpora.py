"""Synthetic texts and reference implementations for the tests."""

import random
import re

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters. Used as the reference tokenizer."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def find_connected_components(ids, edges) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component by propagating labels until convergence."""
    labels, edges = {id_: id_ for id_ in ids}, list(edges)
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


# Covers nulls in every column; empty, wordless and very long texts; duplicate texts; a duplicate row; and extreme IDs.
EDGE_CASE_DOCUMENTS = [
    (0, None, None, None),
    (1, "", "en", "a"),
    (2, " \n\t ", "en", "a"),
    (3, "?! ... --", None, "b"),
    (4, "Ünï cödé 中文 😀 İß <|endoftext|> é \x00 end.", "de", None),
    (5, generate_text(1, 200_000), "en", "a"),
    (6, generate_text(2, 60), "en", "a"),
    (6, generate_text(2, 60), "en", "a"),
    (7, generate_text(2, 60), "fr", "c"),
    (None, generate_text(3, 40), "en", "a"),
    (-(2**63), "one", "en", "a"),
    (2**63 - 1, "One.", "en", "a"),
]
