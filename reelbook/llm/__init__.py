"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface;
``jobs.py`` applies them to the shared input tables.  Nothing outside this
package imports it.
"""
