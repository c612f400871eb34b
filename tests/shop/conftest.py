from __future__ import annotations

import pytest

from tests.builders import shop_with
from tests.shop import odd_shop


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("odd")
    shop_with(spark, dataset_dir, **odd_shop.TABLES)
    return str(dataset_dir)
