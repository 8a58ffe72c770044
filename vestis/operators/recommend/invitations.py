"""Which customers to invite to each limited drop.

This is the recommender turned round: for each product the customers whose taste
fits it best.  Customers are many and drops few, so each task compares its customers
with a block of drops and passes on its best ``n`` for each; what is shuffled does
not grow with the number of customers.  Drops with equal vectors are scored once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import merge
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions.ranking import materialise
from vestis.operators.recommend import content, topk

N_INVITED = 500
BLOCK_DROPS = 1000


def _closest(drops: pd.DataFrame, n: int):
    """A function that finds the ``n`` closest customers of its rows for each of ``drops``."""
    number = {product: i for i, product in enumerate(drops["product_id"])}
    vectors, which = np.unique(np.stack(drops["vector"].to_list()), axis=0, return_inverse=True)
    length = np.linalg.norm(vectors, axis=1)
    units = vectors / np.where(length > 0, length, 1)[:, None]

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[list[tuple[float, str]]] = [[] for _ in number]
        for part in batches:
            part = part.sort_values("customer_id")
            customers, tastes = part["customer_id"].to_numpy(object), topk.query_matrix(part, vectors.shape[1])
            length = np.linalg.norm(tastes, axis=1)
            scores = np.round(tastes / np.where(length > 0, length, 1)[:, None] @ units.T, topk.ROUND_DIGITS) + 0.0
            order = np.argsort(-scores, axis=0, kind="stable")
            buyers: dict[int, list[int]] = {}
            for row, bought in enumerate(part["exclude"]):
                for product in bought:
                    if product in number:
                        buyers.setdefault(number[product], []).append(row)
            for drop, vector in enumerate(which.ravel()):
                own = buyers.get(drop, [])
                best = order[:n + len(own), vector]
                best = best[~np.isin(best, own)][:n] if own else best
                new = zip((-scores[best, vector]).tolist(), customers[best].tolist())
                found[drop] = list(islice(merge(found[drop], new), n))
        for product, own in zip(number, found):
            yield pd.DataFrame({"product_id": pd.Series([product] * len(own), dtype=object),
                                "customer_id": pd.Series([c for _, c in own], dtype=object),
                                "score": np.array([-s for s, _ in own], dtype=float)})

    return search


def drop_invitations(customers: DataFrame, lines: DataFrame, catalog: DataFrame, n: int = N_INVITED,
                     block: int = BLOCK_DROPS) -> DataFrame:
    """The ``n`` customers of ``customers`` whose taste profile is most similar to each
    limited drop among those who have no line of it.

    Scores are compared after rounding to 9 decimals, and ties go to the smaller
    customer id.  Customers without a profile are not invited."""
    features = materialise(content.product_features(catalog))
    names = content.feature_index(features)
    drops = catalog.where("is_drop").select("product_id")
    vectors = materialise(content.item_vectors(features.join(drops, "product_id", "left_semi"), names))
    tastes = content.profile_queries(content.customer_profiles(lines, catalog, features, customers), names)
    tastes = materialise(topk.with_exclusions(tastes, lines.join(drops, "product_id", "left_semi")))
    schema = "product_id string, customer_id string, score double"
    blocks = vectors.count() // block + 1
    of_block = F.pmod(F.xxhash64("product_id"), F.lit(blocks))
    found = [tastes.mapInPandas(_closest(part, n), schema)
             for part in (vectors.where(of_block == i).toPandas() for i in range(blocks)) if len(part)]
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), F.asc("customer_id"))
    every = reduce(DataFrame.unionByName, found) if found else lines.sparkSession.createDataFrame([], schema)
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
