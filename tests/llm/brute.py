"""Plain Python versions of the text operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None, size: int) -> set:
    words = WORDS.findall(lower(text or ""))
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def near_groups(docs: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """doc_id to (number of shingles, smallest linked doc_id)."""
    sets = {d: shingles(t, size) for d, t in docs.items()}
    parent = {d: d for d in docs}

    def top(d):
        while parent[d] != d:
            parent[d] = parent[parent[d]]
            d = parent[d]
        return d

    having = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            having[x].append(d)
    common = defaultdict(int)
    for group in having.values():
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                common[a, b] += 1
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            x, y = sorted((top(a), top(b)))
            parent[y] = x
    return {d: (len(sets[d]), top(d)) for d in docs}


def owners(docs: dict[int, str | None], best) -> dict[int, tuple[int, int, str]]:
    """doc_id to (doc_id that stays, group size, checksum)."""
    groups = defaultdict(list)
    for d, t in docs.items():
        groups[lower(t or "")].append(d)
    return {d: (best(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}


def without_repeats(docs: dict[int, str | None], window: int) -> dict[int, tuple[int, int, int, str]]:
    """doc_id to (bytes, bytes removed, spans removed, checksum of the rest)."""
    first: dict[bytes, int] = {}
    raw = {d: (docs[d] or "").encode() for d in sorted(docs)}
    for d, t in raw.items():
        for i in range(len(t) - window + 1):
            first.setdefault(t[i:i + window], d)
    out = {}
    for d, t in raw.items():
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if first[t[i:i + window]] < d:
                gone[i:i + window] = b"\1" * window
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out[d] = len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, x in zip(t, gone, strict=True) if not x)).hexdigest()
    return out


def targets(sizes: dict[str | None, int], weights: tuple, most: int) -> dict[str | None, float]:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        share = (total - sum(fixed.values())) / (sum(weight[s] for s in free) or 1)
        over = [s for s in free if share * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: share * weight[s] for s in free}
        fixed |= {s: most * sizes[s] for s in over}


def runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of each maximal run with two periods and ``least`` words."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            part = words[i:i + size]
            if size >= max(least, 2 * q) and all(any(part[k] != part[k + p] for k in range(size - p)) for p in range(1, q)):
                found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def source_differences(rows: list[tuple], least: int, listed: int) -> set[tuple]:
    """(lang, source, part, item, value, rank) for rows of (text, lang, source)."""
    counts, holding = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for text, lang, source in (tuple(x or "" for x in row) for row in rows):
        terms = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source]
        for term in terms:
            counts[lang, source][term] += 1
        for term in set(terms):
            holding[lang, term] += 1
    found = set()

    def ranked(lang, source, part, values):
        order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
        found.update((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(order) if part == "pair" or k < listed)

    def differ(p, q):
        return (p - q) * (p - q) // (p + q)

    for lang in {lang for lang, _ in counts}:
        kept = [t for (of, t), n in holding.items() if of == lang and n >= least]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        columns = {s: [c.get(t, 0) for t in kept] for s, c in own.items()}
        total = [sum(c) for c in zip(*columns.values(), strict=True)]
        p = {s: [1 + 10**9 * (n + 2) // (sum(c) + 2 * len(kept)) for n in c] for s, c in columns.items()}
        q = [1 + 10**9 * (n + 2) // (sum(total) + 2 * len(kept)) for n in total]
        for s in own:
            ranked(lang, s, "pair", {o: sum(map(differ, p[s], p[o])) for o in own if o != s})
            ranked(lang, s, "term", {t: differ(a, b) for t, n, a, b in zip(kept, columns[s], p[s], q, strict=True) if n and a > b})
    return found
