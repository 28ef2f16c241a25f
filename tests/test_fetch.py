"""Memory of the tasks that fetch pages."""

from pyspark.sql import functions as F

from searchlake.sources.fetch import fetch_pages


def test_answers_do_not_pile_up(spark):
    """1,000 made-up answers of half a megabyte each; each begins with the task's memory in pages of 4096 bytes."""
    def fetch(request, attempt):
        with open("/proc/self/statm") as memory:
            return 200, memory.read().split()[1].ljust(500_000)

    landed = fetch_pages(spark.range(1000), fetch, ["id"], partitions=1)
    pages = [int(r[0]) for r in landed.select(F.trim("body")).collect()]
    assert len(pages) == 1000 and (max(pages) - min(pages)) * 4096 < 300e6
