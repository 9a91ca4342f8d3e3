"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any table of documents; the
module ``queries`` applies them to a folder of tables. Nothing else in the
package imports this subpackage.
"""
