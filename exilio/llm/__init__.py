"""Operators that prepare text for training language models.

Every operator takes DataFrames and returns DataFrames; :mod:`exilio.llm.queries`
applies each one to landed tables. Nothing else in the library imports this
package.
"""
