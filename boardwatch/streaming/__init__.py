"""Structured Streaming versions of the jobs.

Streams are connected through tables, so each has its own checkpoint and can stop independently::

    trend pages -> history -> rates -+-> buzz alerts -> still available <- listings
                      |              +-> due alerts, episodes                |
                      |              +-> daily rate leaders          cooldown alerts
                      +-> late rows, feed outages, daily leaders

Snapshots can arrive days late, and a watermark would drop them. All state is therefore stored in
tables that ``foreachBatch`` maintains with the batch operators. These accept arbitrarily late
data, run entirely in the JVM, and distribute a high-volume feed across many tasks.
"""
