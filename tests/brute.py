"""Plain-Python statements of the pipeline's rules, used to check the Spark jobs row by row."""

import math
import re

_SPLIT = re.compile("[^a-z0-9_]+")


def tokens(text):
    return [t for t in _SPLIT.split(text.lower()) if t]


def is_blank(text):
    return text.strip() == ""


def score(text, weights):
    """(z, prediction, confidence) of the lexicon classifier."""
    if is_blank(text):
        return None, 0, 0.0
    z = -1.0 + sum(weights.get(t, 0.0) for t in tokens(text))
    conf = 1.0 / (1.0 + math.exp(-abs(z)))
    return z, 1 if z > 0 else 0, conf


def place_keys(places):
    """key -> (smallest place_id, its name), and key -> set of names."""
    first, names = {}, {}
    for pid, name, aliases in places:
        for label in [name] + list(aliases or []):
            toks = tokens(label)
            if not toks:
                continue
            key = " ".join(toks)
            if key not in first or pid < first[key][0]:
                first[key] = (pid, name)
            names.setdefault(key, set()).add(name)
    return first, names


def extract(text, hazards, first, max_len):
    toks = tokens(text)
    disaster = next((hazards[t] for t in toks if t in hazards), "None")
    location = "None"
    for i in range(len(toks)):
        for n in range(max_len, 0, -1):
            if i + n <= len(toks) and " ".join(toks[i:i + n]) in first:
                location = first[" ".join(toks[i:i + n])][1]
                break
        if location != "None":
            break
    return disaster, location
