"""Prefix-filter signatures: any two sufficiently similar sets share at least one.

A standard prefix filter indexes a set's rarest tokens individually, which yields many candidate
pairs when even those tokens are frequent. Here a token of class ``k`` is indexed only in
combinations of ``k`` tokens from its class. The first ``k - 1`` tokens form no combination, so the
prefix is extended until its *coverage* (the number of tokens another set must lack to share no
combination) exceeds the number a similar set can lack. To limit the number of combinations, each
class is hash-partitioned into groups. The number of groups depends on the pair's *level*: the size
of the smaller set, rounded down to a power of two.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations

_TOKENS_PER_GROUP = 8
_SIGNATURE_MASK = (1 << 63) - 1


def compute_signatures(
    set_size: int, tokens: Sequence[int], class_ends: Sequence[int], threshold: Fraction
) -> dict[int, int]:
    """Map each signature of a set to the maximum overlap if it is the first shared signature.

    ``tokens`` are in the global token order, with class ``k`` ending at ``class_ends[k - 1]``. The
    other ``set_size - len(tokens)`` tokens are unique to this set, so they count toward coverage
    without being indexed.
    """
    min_overlap = math.ceil(threshold * set_size)
    signatures: dict[int, int] = {}
    for level in range(min_overlap.bit_length() - 1, set_size.bit_length()):
        num_groups = _groups_per_class(1 << level, len(class_ends) + 1, threshold)
        level_class_ends = class_ends if num_groups else ()
        for signature, max_overlap in _iter_prefix_signatures(
            tokens, level_class_ends, max(num_groups, 1), min_overlap
        ):
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
    return signatures


def _groups_per_class(min_set_size: int, num_classes: int, threshold: Fraction) -> int:
    """Return the largest group count that leaves every set at a level enough coverage.

    Returns 0 to fall back to single-token signatures: very small sets have too few tokens for a
    group, and a low threshold would put too many tokens in each group.
    """
    uncovered_per_group = max(math.comb(num_classes, 2), 1)
    spare_tokens = math.ceil(threshold * min_set_size) - 1
    num_groups = min(
        min_set_size // _TOKENS_PER_GROUP, spare_tokens // uncovered_per_group
    )
    max_prefix_length = 2 * min_set_size / threshold * (1 - threshold)
    return num_groups if max_prefix_length <= num_groups * _TOKENS_PER_GROUP else 0


def _iter_prefix_signatures(
    tokens: Sequence[int], class_ends: Sequence[int], num_groups: int, min_overlap: int
) -> Iterator[tuple[int, int]]:
    max_overlap = len(tokens)
    seen_by_group: dict[tuple[int, int], list[int]] = defaultdict(list)
    for position, token in enumerate(tokens):
        if max_overlap < min_overlap:
            return
        class_index = bisect_right(class_ends, position)
        group = seen_by_group[class_index, token % num_groups]
        for other_tokens in combinations(group, class_index):
            yield sum(other_tokens, token) & _SIGNATURE_MASK, max_overlap
        max_overlap -= len(group) >= class_index
        group.append(token)
