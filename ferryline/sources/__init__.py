"""Reading and writing the tables, topics, subscriptions and warehouse tables the jobs use."""
