"""Recurrence relations, in which each value depends on the previously computed one.

Window functions cannot express these, so they are computed by folding over an array. The array
should contain one element per calendar period, never one per tick.
"""

from collections.abc import Mapping

_BLOCK_SIZE = 32


def recurrence(items: str, state: Mapping[str, tuple[str, str]]) -> str:
    """Return SQL for an array of the state after each element of the non-empty array ``items``.

    ``state`` maps each field name to its initial and update SQL expressions. The update expression
    can reference the current element as ``item`` and the previous state as ``before``.

    Appending to an array copies it, so states are accumulated in small blocks to limit the
    quadratic copying cost on long histories.
    """
    initial_state, next_state = (
        f"struct({', '.join(f'{exprs[index]} AS {name}' for name, exprs in state.items())})"
        for index in (0, 1)
    )
    block = f"""aggregate(slice({items}, first, {_BLOCK_SIZE}), slice(element_at(blocks, -1), -1, 1),
        (states, item) -> concat(states, transform(slice(states, -1, 1), before -> {next_state})))"""
    return f"""aggregate(sequence(1, size({items}), {_BLOCK_SIZE}), array(array({initial_state})),
        (blocks, first) -> concat(blocks, array(slice({block}, 2, {_BLOCK_SIZE}))),
        blocks -> flatten(slice(blocks, 2, size(blocks))))"""
