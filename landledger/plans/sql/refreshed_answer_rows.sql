-- with: stocks = updated_stocks, legend = extended_legend, transition_rows = merged_transitions
-- uses: answer_rows
SELECT * FROM answer_rows
