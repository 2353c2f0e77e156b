"""DataFrame-to-DataFrame operators: trends, tokens, sentiment, graph, topics, posts, approximations."""
