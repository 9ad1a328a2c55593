-- Envelope shape and topic per request mode; unknown modes are key-value.
SELECT request_id,
       CASE WHEN mode = 'Graph (Neo4j)' THEN 'graph'
            WHEN mode = 'Document (MongoDB)' THEN 'document' ELSE 'keyvalue' END AS shape,
       CASE WHEN mode = 'Graph (Neo4j)' THEN 'neo4j-tx-topic'
            WHEN mode = 'Document (MongoDB)' THEN 'mongo-tx-topic' ELSE 'redis-tx-topic' END AS topic
FROM tx_requests
