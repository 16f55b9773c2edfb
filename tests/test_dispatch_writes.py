"""What a dispatch writes: log rows, path documents and delivered orders, also after a stop and while orders come in."""

import pytest

from conftest import data_root
from terraroute.plans.context import Context


def test_each_blocking_rule_has_its_own_surface(spark):
    data = f"{data_root()}/sf0.001"

    def passable(most):
        ctx = Context(spark, data, blocked=lambda cost: cost >= most)
        return ctx.surface.passable.count()

    counts = [passable(most) for most in (1.5, 100, 2, 1.5)]
    assert counts[0] < counts[2] < counts[1] and counts[3] == counts[0]
