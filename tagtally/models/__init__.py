"""Models trained on the catalog: clustering, recommendations, embeddings and topics."""
