"""Tables maintained by Structured Streaming.

Late rows are never dropped, so watermarks cannot be used to evict state. State is therefore kept in
date-partitioned tables rather than in the executors' state store. A micro-batch writes only the
affected keys, and old partitions need no processing until late data arrives for them.
"""
