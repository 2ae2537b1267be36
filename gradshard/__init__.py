"""gradshard: distributed gradient-descent training of linear models on Spark tables.

Three training strategies share one engine:

* ``sync``       - one global (mini-)batch gradient and one step per round;
* ``local``      - every shard takes K steps on its own rows, then the shard
                   models are averaged;
* ``tiny_batch`` - every consecutive batch of B rows inside a shard takes K
                   steps from the shared model; the batch models are averaged
                   per shard and then over shards.

Each of them fits many independent problems (datasets, requested runs) at
once: one Spark job per round serves every problem, and only a few vectors
per problem travel between the executors and the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
