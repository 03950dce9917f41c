"""Plain restatements of what the operators return, for small inputs."""

import re
from collections import Counter
from itertools import combinations
from math import log

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def quality_facts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def contamination(text, items):
    words = ITEM_WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, own in items:
        own = ITEM_WORD.findall((own or "").translate(LOWER))
        n = min(13, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def secrets(text):
    text, out = text or "", []
    assign = r"""((?:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, least) in enumerate([("assign", assign, 6), ("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)]):
        for m in re.finditer(pattern, text):
            if len(m[2] if order == 0 else m[0]) >= least:
                out.append((m.start(), order, m.end(), kind))
    return sorted(out)


def shingle_set(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(texts):
    """Smallest id reachable by links, for a dict of texts by id."""
    sets = {k: shingle_set(t) for k, t in texts.items()}
    part = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = {k: low if p == high else p for k, p in part.items()}
    return {k: (len(sets[k]), p) for k, p in part.items()}


def entropy(texts, targets, weight=10):
    """Number of words and mean loss under both models, for a dict of texts by id."""
    words = {k: WORD.findall((t or "").translate(LOWER)) for k, t in texts.items()}
    vocabulary, out = {w for own in words.values() for w in own}, {k: [len(own)] for k, own in words.items()}
    for members in (texts, targets):
        single = Counter(w for k in members for w in words[k])
        both = Counter(p for k in members for p in zip(words[k], words[k][1:]))
        for k, own in words.items():
            chance = [(single[w] + 1) / (single.total() + len(vocabulary)) for w in own]
            losses = [-log((both[a, b] + weight * c) / ((single[a] if a else 0) + weight)) for a, b, c in zip([None, *own], own, chance)]
            out[k].append(sum(losses) / len(own) if own else None)
    return out
