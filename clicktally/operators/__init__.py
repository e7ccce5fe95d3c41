"""Table operators: click decoding and the blacklist fold, word counting, reshaping and the custom mean."""
