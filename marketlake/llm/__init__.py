"""Corpus preparation for language-model training: one module per operator.

Every operator takes DataFrames and returns DataFrames; nothing outside this
package depends on it.
"""
