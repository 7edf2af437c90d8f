"""Web shop jobs: product texts and embeddings, user histories and recommendations."""
