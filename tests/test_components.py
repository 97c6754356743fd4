"""Connected components: long chains, stars and odd links."""

from claimsbook.operators.components import connected_components


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(1000, 2000)]
    star = [(5000, 5000 + i) for i in range(1, 400)]
    odd = [(7, 7), (8, None), (3, 2), (2, 3), (3, 2)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = {i: 1000 for i in range(1000, 2001)} | {i: 5000 for i in range(5000, 5400)} | {7: 7, 2: 2, 3: 2}
    assert got == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
