"""Dataset registry, landed-file readers, the bronze/silver/gold lake and the database sink."""
