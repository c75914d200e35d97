"""Jobs that prepare text for training language models: filtering, de-duplication, tokenization and scoring."""
