"""Validity of made-up shapes, and agreement with the JTS library shipped with Spark."""

import math
import random
import time

import numpy as np
import pytest

from padron.functions.validity import is_valid

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
NOTCHED = [(0, 0), (10, 0), (10, 10), (6, 10), (6, 4), (4, 4), (4, 10), (0, 10), (0, 0)]
DIAMOND = [(5, 0), (10, 5), (5, 10), (0, 5), (5, 0)]


def box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


SHAPES = {
    "square": ([[SQUARE]], True),
    "nothing": ([], True),
    "repeated vertices": ([[[(0, 0), (0, 0), *SQUARE[1:]]]], True),
    "hole touches its shell twice": ([[SQUARE, [(0, 5), (5, 3), (10, 5), (5, 7), (0, 5)]]], False),
    "hole touches its shell once": ([[SQUARE, [(0, 5), (5, 3), (8, 5), (5, 7), (0, 5)]]], True),
    "part in a part, corners on its edges": ([[SQUARE], [DIAMOND]], False),
    "hole in a notch outside the shell": ([[NOTCHED, box(4.5, 5, 1, 2)]], False),
    "hole in a hole, corners on its edges": ([[box(-5, -5, 20, 20), SQUARE, DIAMOND]], False),
    "part in a hole": ([[box(-5, -5, 20, 20), SQUARE], [box(2, 2, 3, 3)]], True),
    "part fills a hole": ([[box(-5, -5, 20, 20), SQUARE], [SQUARE]], False),
    "ring of three touching holes": ([[box(-5, -5, 30, 30), [(0, 0), (6, 0), (3, 4), (0, 0)], [(6, 0), (9, 4), (12, 0), (6, 0)], [(3, 4), (9, 4), (6, 9), (3, 4)]]], False),
    "chain of two touching holes": ([[box(-5, -5, 30, 30), [(0, 0), (6, 0), (3, 4), (0, 0)], [(6, 0), (9, 4), (12, 0), (6, 0)]]], True),
    "parts share a corner": ([[SQUARE], [box(10, 10, 5, 5)]], True),
    "parts share an edge": ([[SQUARE], [box(10, 2, 5, 5)]], False),
    "bow tie": ([[[(0, 0), (10, 10), (10, 0), (0, 10), (0, 0)]]], False),
    "ring touches itself": ([[[(0, 0), (10, 0), (10, 10), (5, 0), (0, 10), (0, 0)]]], False),
    "spike": ([[[(0, 0), (10, 0), (10, 10), (10, 15), (10, 10), (0, 10), (0, 0)]]], False),
    "open ring": ([[SQUARE[:-1]]], False),
    "collapsed": ([[[(0, 0), (5, 5), (0, 0), (0, 0)]]], False),
}


def rings(shape):
    return [[np.array(r, dtype=float) for r in part] for part in shape]


@pytest.fixture(scope="module")
def valid_for_jts(spark):
    jvm = spark._jvm
    reader = jvm.org.locationtech.jts.io.WKTReader(jvm.org.locationtech.jts.geom.GeometryFactory())
    ring = lambda r: "(" + ",".join(f"{float(x)!r} {float(y)!r}" for x, y in r) + ")"
    return lambda shape: reader.read("MULTIPOLYGON (" + ",".join("(" + ",".join(map(ring, part)) + ")" for part in shape) + ")").isValid()


@pytest.mark.parametrize("name", SHAPES)
def test_named_shapes(name, valid_for_jts):
    shape, expected = SHAPES[name]
    assert is_valid(rings(shape)) is expected
    if shape and name != "open ring":
        assert valid_for_jts(shape) is expected


def test_random_touching_shapes_match_jts(valid_for_jts):
    rng = random.Random(1)
    flags = []
    for _ in range(3000):
        def ring():
            x, y, size = rng.randint(0, 6), rng.randint(0, 6), rng.randint(1, 4)
            corner = rng.choice([box(x, y, size, rng.randint(1, 4)), [(x + size, y), (x + 2 * size, y + size), (x + size, y + 2 * size), (x, y + size), (x + size, y)],
                                 [(x, y), (x + size, y), (x, y + size), (x, y)]])
            return corner if rng.random() < 0.5 else corner[::-1]
        shape = [[rng.choice([ring(), box(0, 0, 10, 10)])] + [ring() for _ in range(rng.randint(0, 3))] for _ in range(rng.randint(1, 2))]
        flags.append(valid_for_jts(shape))
        assert is_valid(rings(shape)) is flags[-1], shape
    assert 100 < sum(flags) < 2900


def test_large_parts_take_seconds():
    circle = lambda x, n: [(x + 100 * math.cos(2 * math.pi * i / n), 100 * math.sin(2 * math.pi * i / n)) for i in range(n)]
    parts = [[ring + ring[:1]] for ring in (circle(0, 20000), circle(201, 20000))]
    began = time.time()
    assert is_valid(rings(parts)) is True
    assert is_valid(rings([*parts, [[(p[0] + 50, p[1]) for p in parts[0][0]]]])) is False
    assert time.time() - began < 20
