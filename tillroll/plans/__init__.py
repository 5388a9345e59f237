"""Jobs of (spark, data_root): each reads the stored tables under data_root and
returns its result as a DataFrame.  Jobs that keep tables (the star schema, the
marts, the model, stream state) write them under the session's shared work folder.
"""
