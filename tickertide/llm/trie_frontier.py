"""Find all word pairs at edit distance 1 by traversing tries stored as DataFrames.

A search state (word, position, node, edits) tracks the characters consumed, the current node and the edits used. Each
iteration joins all states with the next level of the edge table, and a state that reaches a leaf with one edit has
found a neighbour. Three optimisations limit the frontier size and the number of iterations:

- A single edit leaves one half of a word unchanged (Mihov and Schulz, 2004). Tries are therefore built per direction
  and word length, and each search starts at the node for its unchanged half rather than at a shared root.
- Edits are symmetric, so only deletions and substitutions with a higher code point are tried.
- Paths are compressed up to the next branch, as in a radix tree, so very long words add no levels.

A node has at most one edge per character, which bounds the join fan-out regardless of how many words share the node.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.session import materialize, materialized


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Binary-search the common prefix length, in code points, of two different strings of equal length."""

    def extend(acc: Column, exponent: Column) -> Column:
        candidate = acc + F.pow(F.lit(2), exponent).cast("int")
        return F.when(
            F.left(left, candidate) == F.left(right, candidate), candidate
        ).otherwise(acc)

    prefix_length = F.aggregate(
        F.sequence(F.ceil(F.log2(F.length(left))), F.lit(0), F.lit(-1)),
        F.lit(0),
        extend,
    )
    return F.when(
        F.substring(left, 1, 1) == F.substring(right, 1, 1), prefix_length
    ).otherwise(0)


def _reverse_if_backward(word: Column) -> Column:
    return F.when(F.col("backward"), F.reverse(word)).otherwise(word)


def build_initial_states(words: DataFrame) -> DataFrame:
    """Build four search states per word: forward and backward, against words of equal length and one shorter.

    ``surplus`` is the word's length minus the length of the words in the target trie. A node's key combines its trie
    and its prefix, so keys are unique across tries.
    """
    searches = [
        F.struct(F.lit(backward), F.lit(length_diff))
        for backward in (False, True)
        for length_diff in (0, 1)
    ]
    states = words.select(
        "word", F.inline(F.array(*searches)).alias("backward", "surplus")
    )
    word = _reverse_if_backward(F.col("word"))
    direction = F.col("backward").cast("int")
    length = F.length("word") - F.col("surplus")
    mid = F.shiftright(length + direction, 1)
    node = F.concat_ws(":", direction, length, F.left(word, mid))
    return states.filter(mid < length).withColumns(
        {"word": word, "position": mid, "node": node, "edits": F.lit(0)}
    )


def edge_level(frontier: DataFrame) -> DataFrame:
    """Return the outgoing edges of the frontier's nodes: ``node``, ``label`` and whether the edge ends in a ``leaf``.

    Each level is built from the states of the trie's own words, which are those that traverse it without an edit.
    """
    suffix = F.substr("word", F.col("position") + 1)
    exact = frontier.filter((F.col("edits") == 0) & (F.col("surplus") == 0))
    branches = exact.groupBy("node", F.substring(suffix, 1, 1)).agg(
        F.min(suffix).alias("low"), F.max(suffix).alias("high")
    )
    low, high = F.col("low"), F.col("high")
    label = F.when(low == high, low).otherwise(
        F.left(low, _common_prefix_length(low, high))
    )
    return branches.select("node", label.alias("label"), (low == high).alias("leaf"))


def advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state one level, following edges that match exactly or with the single allowed edit."""
    position, edits, length_diff, label = map(
        F.col, ("position", "edits", "surplus", "label")
    )
    label_len = F.length(label)
    segment = F.substr("word", position + 1, label_len)
    prefix_len = _common_prefix_length(segment, label)
    # At the first mismatch, a substitution skips a character in both strings, and a deletion only in the word.
    suffix_matches = F.substr(
        "word", position + prefix_len + 2, label_len - prefix_len - 1 + length_diff
    ) == F.substr(label, prefix_len + 2 - length_diff)
    can_edit = (edits == 0) & ((length_diff == 1) | (segment < label))
    edit_cost = (segment != label).cast("int")
    updates = {
        "position": position + label_len + edit_cost * length_diff,
        "node": F.concat("node", label),
        # If a longer word reaches a leaf with no edits, count its last character as a deletion.
        "edits": F.greatest(edits + edit_cost, F.when(F.col("leaf"), length_diff)),
    }
    transitions = frontier.join(edges, "node").filter(
        (segment == label) | can_edit & suffix_matches
    )
    return (
        transitions.withColumns(updates)
        .filter(~F.col("leaf") | (edits == 1))
        .drop("label")
    )


def _extract_neighbour_pairs(leaf_states: DataFrame) -> DataFrame:
    word = _reverse_if_backward(F.col("word"))
    neighbour = _reverse_if_backward(
        F.right("node", F.length("word") - F.col("surplus"))
    )
    # Both directions find a deletion from a run of repeated characters that spans the midpoint.
    # Deduplicate by keeping the forward match.
    has_forward_match = word.startswith(
        F.left(neighbour, F.shiftright(F.length(neighbour), 1))
    )
    pairs = [
        F.struct(a.alias("word"), b.alias("neighbour"))
        for a, b in ((word, neighbour), (neighbour, word))
    ]
    return leaf_states.filter(~(F.col("backward") & has_forward_match)).select(
        F.inline(F.array(*pairs))
    )


def find_one_edit_neighbours(words: DataFrame) -> DataFrame:
    """Return distinct (``word``, ``neighbour``) pairs that differ by one inserted, deleted or substituted code point.

    Input words must be distinct. Null and empty words have no neighbours. Both sides of every join are materialized,
    so Spark can split skewed join keys, and losing an executor costs at most one iteration.
    """
    frontier = build_initial_states(words)
    leaf_states = []
    while not (leaf_states and frontier.isEmpty()):
        with materialized(edge_level(frontier)) as edges:
            states = materialize(advance(frontier, edges))
        leaf_states.append(states.filter("leaf"))
        frontier = states.filter(~F.col("leaf")).drop("leaf")
    return _extract_neighbour_pairs(reduce(DataFrame.unionByName, leaf_states))
