"""DataFrame transformations over bars and series of bars."""
