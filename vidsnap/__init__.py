"""vidsnap: Spark jobs for repeated snapshots of short-video posts.

A daily worklist names the posts due for a revisit; captured pages and API
responses are turned into typed, de-duplicated 36-column snapshot rows that
are appended to weekly partitioned tables.  Around that sit worklist, capture
store and data-quality jobs, hashtag and text functions, streaming variants
and a few analytics built on the snapshot table.
"""

__version__ = "0.1.0"
