"""Evaluate many weighted sums of terms, computing their common subexpressions only once."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from itertools import chain

import numpy as np

from bestiary.llm.arrays import counts_to_offsets, ranges


def mine_shared_sets(
    sums: Sequence[Collection[int]], n_leaves: int
) -> tuple[list[list[int]], list[list[int]]]:
    """Return the operands of each shared set and the remaining operands of each sum.

    Leaves are numbered from 0 and shared sets from `n_leaves`, in topological order. The most frequent operand
    is greedily paired with the one it co-occurs with most, and the intersection of the sums containing both
    becomes a shared set. That set is then treated as an operand. This repeats until no two sums share two operands.
    """
    # An operand that cannot be paired moves from `active_operands` to `final_operands` and is not counted again.
    active_operands = [set(operands) for operands in sums]
    final_operands = [[] for _ in sums]
    sums_by_operand: dict[int, set[int]] = defaultdict(set)
    for sum_id, operands in enumerate(sums):
        for operand in operands:
            sums_by_operand[operand].add(sum_id)
    shared_sets: list[list[int]] = []
    heap = sorted(
        (-len(sum_ids), operand) for operand, sum_ids in sums_by_operand.items()
    )
    while heap:
        priority, operand = heapq.heappop(heap)
        sum_ids = sums_by_operand[operand]
        if len(sum_ids) == -priority:
            pair_counts = Counter(
                chain.from_iterable(
                    active_operands[sum_id] for sum_id in sum_ids if len(sum_ids) > 1
                )
            )
            del pair_counts[operand]
            partner, pair_count = max(
                pair_counts.items(),
                key=lambda entry: (entry[1], -entry[0]),
                default=(operand, 0),
            )
            if pair_count < 2:
                for sum_id in sum_ids:
                    active_operands[sum_id].remove(operand)
                    final_operands[sum_id].append(operand)
                continue
            set_id, matching_sums = (
                n_leaves + len(shared_sets),
                sum_ids & sums_by_operand[partner],
            )
            common_operands = set.intersection(
                *(active_operands[sum_id] for sum_id in matching_sums)
            )
            for sum_id in matching_sums:
                active_operands[sum_id] -= common_operands
                active_operands[sum_id].add(set_id)
            for member in common_operands:
                sums_by_operand[member] -= matching_sums
            shared_sets.append(sorted(common_operands))
            sums_by_operand[set_id] = matching_sums
            heapq.heappush(heap, (-len(matching_sums), set_id))
        if sum_ids:
            heapq.heappush(heap, (-len(sum_ids), operand))
    return shared_sets, final_operands


class SharedSumDag:
    """A DAG that evaluates sums of `factor * value[term]`, each specified by its distinct (term, factor) leaves.

    The nodes are the shared sets followed by the sums, with one accumulator per node and document. Each term's
    value is added to the nodes that use it directly, then shared sets are propagated along the edges.
    """

    def __init__(
        self, sums: Sequence[Collection[tuple[int, int]]], n_terms: int
    ) -> None:
        leaves = sorted(set(chain.from_iterable(sums)))
        leaf_ids = {leaf: leaf_id for leaf_id, leaf in enumerate(leaves)}
        shared_sets, sum_operands = mine_shared_sets(
            [[leaf_ids[leaf] for leaf in operands] for operands in sums], len(leaves)
        )
        all_edges = [
            (operand, node)
            for node, operands in enumerate([*shared_sets, *sum_operands])
            for operand in operands
        ]
        self.n_shared = len(shared_sets)
        self.n_nodes = len(shared_sets) + len(sum_operands)
        self.edges = [
            (operand - len(leaves), node)
            for operand, node in all_edges
            if operand >= len(leaves)
        ]
        leaf_edges = sorted(
            (*leaves[operand], node)
            for operand, node in all_edges
            if operand < len(leaves)
        )
        terms, self._factors, self._nodes = (
            np.array(leaf_edges, np.int64).reshape(-1, 3).T.copy()
        )
        self.fan_out = np.bincount(terms, minlength=n_terms)
        self._first = counts_to_offsets(self.fan_out)

    def evaluate(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        values: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Return a matrix with one row per sum and one column per document, given sparse (term, document, value) entries."""
        accumulators = np.zeros((self.n_nodes, n_documents), np.int64)
        fan_out = self.fan_out[terms]
        edge_indices = ranges(self._first[terms], fan_out)
        flat_indices = self._nodes[edge_indices] * n_documents + np.repeat(
            documents, fan_out
        )
        np.add.at(
            accumulators.ravel(),
            flat_indices,
            self._factors[edge_indices] * np.repeat(values, fan_out),
        )
        rows = list(accumulators)
        for operand, node in self.edges:
            rows[node] += rows[operand]
        return accumulators[self.n_shared :]
