"""A grouping genetic algorithm for packing items into as few bins as possible.

A solution is a list of bins and a bin a list of item numbers.  These are
plain functions on one bounded group of items; ``packing`` distributes them.
"""

from __future__ import annotations

import numpy as np

Solution = list[list[int]]


def best_fit(lengths: list[int], capacity: int, items: list[int], bins: Solution) -> Solution:
    """Adds items, longest first, each to the fullest bin that still has room for it.

    Bins are kept in lists by free room; a bit set of the rooms in use gives
    the tightest one at once.
    """
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for b in bins:
        room = capacity - sum(lengths[i] for i in b)
        by_room[room].append(b)
        rooms |= 1 << room
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        need = lengths[i]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            b.append(i)
        else:
            room = capacity
            b = [i]
            bins.append(b)
        by_room[room - need].append(b)
        rooms |= 1 << (room - need)
    return bins


def fitness(lengths: list[int], capacity: int, solution: Solution) -> float:
    """Mean of the squared fill of the bins: few and full bins score high."""
    return sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in solution) / max(1, len(solution))


def crossover(lengths: list[int], capacity: int, giver: Solution, taker: Solution,
              rng: np.random.Generator) -> Solution:
    """A child of ``taker`` that takes over whole well-filled bins of ``giver``.

    Bins of the taker that hold an item of an injected bin are dissolved, so
    that no item occurs twice, as is a tenth of its worst-filled bins.  Their
    other items are displaced and go back by best fit.
    """
    fill = np.array([sum(lengths[i] for i in b) for b in giver])
    full = np.flatnonzero(fill >= capacity - rng.integers(0, 3))
    chosen = full[rng.random(len(full)) < rng.uniform(0.2, 0.8)]
    child = [list(giver[k]) for k in chosen]
    taken = {i for b in child for i in b}
    left = [b for b in taker if taken.isdisjoint(b)]
    left.sort(key=lambda b: sum(lengths[i] for i in b))
    loose = len(left) // 10
    child += [list(b) for b in left[loose:]]
    placed = {i for b in child for i in b}
    return best_fit(lengths, capacity, [i for i in range(len(lengths)) if i not in placed], child)


def first_population(lengths, capacity: int, rng: np.random.Generator, size: int) -> list[Solution]:
    """Best fit by falling length, and best fit after random pairs of items have been joined."""
    lengths = [int(x) for x in lengths]
    population = [best_fit(lengths, capacity, list(range(len(lengths))), [])]
    while len(population) < size:
        order = rng.permutation(len(lengths)).tolist()
        seeds: Solution = []
        for i in order[: len(order) // 2]:
            if seeds and sum(lengths[j] for j in seeds[-1]) + lengths[i] <= capacity:
                seeds[-1].append(i)
            else:
                seeds.append([i])
        population.append(best_fit(lengths, capacity, order[len(order) // 2:], seeds))
    return population


def evolve(lengths, capacity: int, population: list[Solution], rng: np.random.Generator,
           generations: int) -> list[Solution]:
    """The population after so many generations, fittest first.

    Each generation crosses two members and the child replaces the least fit
    one if it is fitter.  It stops early at a packing that needs no more bins
    than the items' total length does.
    """
    lengths = [int(x) for x in lengths]
    scored = sorted(((fitness(lengths, capacity, s), k, s) for k, s in enumerate(population)),
                    key=lambda t: (-t[0], t[1]))
    count = len(scored)
    least = -(-sum(lengths) // capacity)
    for _ in range(generations):
        if len(scored[0][2]) <= least:
            break
        a, b = rng.choice(len(scored), 2, replace=len(scored) < 2)
        child = crossover(lengths, capacity, scored[max(a, b)][2], scored[min(a, b)][2], rng)
        score = fitness(lengths, capacity, child)
        if score > scored[-1][0]:
            scored[-1] = (score, count, child)
            count += 1
            scored.sort(key=lambda t: (-t[0], t[1]))
    return [s for _, _, s in scored]
