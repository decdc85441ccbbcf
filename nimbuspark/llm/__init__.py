"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents or web pages;
:mod:`nimbuspark.llm.jobs` applies them to the tables of one folder.
"""
