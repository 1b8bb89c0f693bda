from __future__ import annotations

from collections.abc import Iterator

import pytest

from funnelworks.scratch import short_lived_scratch


@pytest.fixture(autouse=True)
def scratch_of_one_test() -> Iterator[None]:
    with short_lived_scratch():
        yield
