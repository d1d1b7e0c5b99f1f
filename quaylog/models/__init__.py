"""Models trained on historical chats and logs."""
