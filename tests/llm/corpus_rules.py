"""Plain statements of the rules that the operators follow, for comparing results on small rows."""

import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowered(text):
    return text.translate(LOWER)


def jaccard_percent(x, y, percent):
    return 100 * len(x & y) >= percent * len(x | y)


def groups_of(ids, links):
    """The smallest id that links reach from each id."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group
