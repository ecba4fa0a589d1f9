"""reelbook: a Spark-native ledger of watched and unwatched films.

The library turns users' exports from a film site (ratings and lists),
an older site's saved watchlist pages and an earlier extraction of that
list into one ledger of seen and unseen films per user, and reports on
it: backlog by year of adding and snapshots by release year as of every
past year.  Every step is a ``DataFrame -> DataFrame`` function that
works for any number of users at once.
"""

__version__ = "0.1.0"
