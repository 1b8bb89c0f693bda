from funnelworks.llm.cli import main

main()
