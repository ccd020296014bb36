"""Label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_label(rank_desc: Column, rank_asc: Column, top: int = 3, bottom: int = 10) -> Column:
    """``top_<top>`` when ranked within ``top`` from above, else ``bottom_<bottom>``
    when ranked within ``bottom`` from below, else null; the first rule wins."""
    return (F.when(rank_desc <= top, F.lit(f"top_{top}"))
            .when(rank_asc <= bottom, F.lit(f"bottom_{bottom}")))
