"""Operations of a training-data pipeline: filtering, de-duplication, mixing,
sharding, packing, formatting, scoring, search and text extraction.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables of a folder.
"""
